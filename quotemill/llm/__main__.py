"""The command line of the text jobs: ``python -m quotemill.llm``."""

from quotemill.cli import main
from quotemill.llm import plans

_OPTION_HELP = {
    "output_dir": "where the archives are kept; without it, a new scratch folder",
    "percent": "the least Jaccard similarity of linked documents",
    "tokenizer": "a tokenizer.json; without it, the word tokenizer in TOKENIZER_DIR",
    "width": "how many words a shingle has",
}

if __name__ == "__main__":
    main(modules=[plans], meanings=_OPTION_HELP)
