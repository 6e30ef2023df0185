"""Training examples for an unannotated corpus, built by injecting synthetic PII into its text.

Non-PII numbers and codes are injected the same way as unlabelled negative examples, so the model
learns to distinguish the two. All values are randomly generated, not taken from real people.
"""

import random
import re
import string
from collections.abc import Sequence

from quotemill.llm.pii_patterns import Span

# Common English, German, French and Spanish given names that are not also ordinary words.
GIVEN_NAMES = tuple(
    "Alice Andreas Andrew Barbara Carlos Carmen Catherine Charles Claire Daniel David Elizabeth "
    "Emily Francisco George Isabelle Jacques James Jane Javier Jennifer Jessica John Joseph Juan "
    "Julia Karen Klaus Laura Linda Lukas Maria Marie Mary Matthew Michael Miguel Monika Nicolas "
    "Patricia Paul Peter Philippe Pierre Richard Robert Sarah Sophie Stefan Susan Thomas Ursula "
    "William Wolfgang".split()
)
# English street name suffixes.
STREET_TYPES = ("Avenue", "Boulevard", "Drive", "Lane", "Road", "Street")
WORD_CLASSES = dict.fromkeys(GIVEN_NAMES, "given") | dict.fromkeys(
    STREET_TYPES, "street"
)

# A template placeholder expands to N characters of an alphabet (<d3>) or to one word (<word>).
_PLACEHOLDER_ALPHABETS = {
    "d": string.digits,
    "x": string.hexdigits[:16],
    "X": string.hexdigits[:16].upper(),
    "A": string.ascii_uppercase,
    "K": string.ascii_uppercase + string.digits,
    "k": string.ascii_letters + string.digits,
}
_PLACEHOLDER = re.compile(r"<([A-Za-z]+)(\d*)>")

# Templates for each PII kind. Braces mark the entity when a template also has a context cue.
_PII_TEMPLATES = {
    "email": (
        "<word>@<word>.com|<word>.<word>@<word>.org|<word>.<d2>@<word><d1>.<word>.com"
        "|<word>_<word><d2>@<word>.co.uk|<word> [at] <word> [dot] com|<word>(at)<word>.org"
        "|<word>.<word> [at] <word>.net|<word> (at) <word> (dot) de|<word>[at]<word>[dot]org"
    ),
    "ip": (
        "1<d2>.<d2>.1<d2>.<d1>|<d2>.1<d2>.<d2>.1<d2>|2001:<x3>a:<x3>1:b<d3>:c<d3>:<x4>:<x4>:<x4>"
        "|2001:db8::<d1>a<x2>:<x4>|fe80::<x4>:<x4>:<x4>:<x4>"
    ),
    "phone": (
        "+<d1> (<d3>) <d3>-<d4>|+<d2> <d2> <d4> <d4>|+<d2> <d3> <d7>|(<d3>) <d3>-<d4>"
        "|<d3>-<d3>-<d4>|<d3>.<d3>.<d4>|phone: {0<d3> <d6>}|tel. {0<d2> <d4> <d4>}"
        "|call {<d3>-<d4>}|tel: {0<d1> <d2> <d2> <d2> <d2>}"
    ),
    "id_number": "<d3>-<d2>-<d4>|SSN: {<d3>-<d2>-<d4>}|SSN {<d9>}|passport no. {<A1><d8>}",
    "iban": (
        "<A2><d2> <d4> <d4> <d4> <d4> <d2>|<A2><d20>|IBAN: {<A2><d2> <A4> <d4> <d4> <d4> <d2>}"
        "|IBAN {<A2><d2> <d4> <d4> <d4> <d4> <d4> <d3>}|<A2><d2> <d4> <d4> <d4> <d4> <d4>"
    ),
    "secret": (
        'token = "{<x40>}"|TOKEN = "{<X40>}"|api_key={<k31>1}|secret: {<x64>}|Bearer {<k39>1}'
        "|password: {<word><d3>}|key = '{<x32>}'|secret = \"{<k23>1}\"|AKIA<K15>2|ghp_<k35>1"
    ),
    "name": (
        "<given> <Word>|<given> <Word>|<given> <A1>. <Word>|Mr. {<Word>}|Mrs. {<given> <Word>}"
        "|Ms. {<Word>}|Dr. {<Word> <Word>}|Prof. {<Word>}|my name is {<Word> <Word>}"
    ),
    "address": (
        "<d1> <Word> <street>|<d2> <Word> <street>|<d3> <Word> <street>|<d4> <Word> <street>"
        "|<d3> <Word> <Word> <street>"
    ),
}
_NON_PII_TEMPLATES = (
    "<d1>|<d2>|<d3>|<d4>|<d6>|<d9>|<d10>|<d13>|<d16>|<d16>|<d1>.<d1>|<d1>.<d2>.<d1>|v<d1>.<d1>"
    "|<d4>-<d2>-<d2>|<d2>/<d2>/<d4>|<d2>.<d2>.<d4>|<d2>:<d2>|<d2>:<d2>:<d2>|$<d3>.<d2>|<d2>%"
    "|<d1>,<d3>,<d3>|<d4>-<d4>|<d3>-<d3>|pages <d3>-<d4>|ISBN <d3>-<d1>-<d2>-<d6>-<d1>"
    "|<d4> <d4> <d4> <d4>|<d4>-<d4>-<d4>-<d4>|<A2>-<A2> <d1>.<d1>|<word><d1>|<A1><d3>|<d2> <Word>"
    "|<d3> <Word> <Word>|<Word> <Word>|<Word> <Word> <Word>, <Word> <d1>.<d1>|@<word>|<x40>"
    "|<d2> <d2> <d2>|<d1> <Word> <Word>|<d2> <Word> <Word>|<d4> <Word> <Word>|the <street>"
    f"|{' '.join(['<Word>'] * 14)}|{' '.join(['<d4>'] * 14)}|{' '.join(['<d3>', '<d2>'] * 7)}"
    '|commit <x40>|sha256: <x64>|md5 = "<x32>"|<x8>-<x4>-<x4>-<x4>-<x12>|<word> = "<word>"'
    "|+<d1>|+<d2> <d2>|(<d4>)|the token <word>|password <word>|<word> @ <word>|<d3>.<d3>.<d3>"
)
# Sentences of one or two words have the same shape as a title and a name; only the words differ.
_SHORT_SENTENCE_TEMPLATES = (
    "<Word>.",
    "<Word>.",
    "<Word> <Word>.",
    "<Word> <word>.",
    "<Word>",
    "<Word>,",
)
# The prefix, regardless of letter case, is all that distinguishes a name from those sentences.
_NAME_PREFIXES = ("Mr.", "Mrs.", "Ms.", "Dr.", "Prof.", "my name is")
_WORD = re.compile(r"[^\W\d_]{3,12}")
_CONTEXT_WORDS = 3


def generate_synthetic_examples(
    corpus: Sequence[str], count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` snippets of ``corpus``, each with an injected value; a third are non-PII.

    Additional snippets contrast prefixed names with capitalised words that are not names.
    Corpus words that contain a digit or an @ are excluded, as they may be real PII.
    """
    rng = random.Random(seed)
    words = [
        word
        for text in corpus
        for word in text.split()
        if not re.search(r"[\d@]|.{40}", word)
    ]
    words += ["".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(50)]
    alpha_words = [word.lower() for word in words if _WORD.fullmatch(word)]

    def expand(placeholder: re.Match) -> str:
        name, length = placeholder.groups()
        if name in _PLACEHOLDER_ALPHABETS:
            return "".join(rng.choices(_PLACEHOLDER_ALPHABETS[name], k=int(length)))
        word = rng.choice(
            {"given": GIVEN_NAMES, "street": STREET_TYPES}.get(name, alpha_words)
        )
        return word if name == "word" else word.title()

    def sample_context() -> list[str]:
        start = rng.randrange(len(words))
        context_words = words[start : start + rng.randint(0, _CONTEXT_WORDS)]
        return list(
            map(rng.choice([str, str, str, str.title, str.upper]), context_words)
        )

    examples = []
    for _ in range(count):
        kind = rng.choice(list(_PII_TEMPLATES)) if rng.randrange(3) else None
        template = rng.choice(_PII_TEMPLATES.get(kind, _NON_PII_TEMPLATES).split("|"))
        rendered = _PLACEHOLDER.sub(
            expand, template if "{" in template else f"{{{template}}}"
        )
        prefix, value, suffix = re.split("[{}]", rendered)
        before = " ".join([*sample_context(), prefix])
        punctuation = rng.choice(["", "", ".", ",", rng.choice(string.punctuation) * 2])
        text = " ".join([before + value + suffix + punctuation, *sample_context()])
        examples.append(
            (text, [(kind, len(before), len(before + value))] if kind else [])
        )

    for _ in range(count // 10):
        name_prefix = rng.choice([str, str.title, str.upper])(
            rng.choice(_NAME_PREFIXES)
        )
        before = " ".join([*sample_context(), name_prefix, ""])
        name = _PLACEHOLDER.sub(expand, rng.choice(["<Word>", "<Word> <Word>"]))
        after = _PLACEHOLDER.sub(
            expand, rng.choice(["", ".", " <word>", ", <word>", ". <Word>"])
        )
        examples.append(
            (before + name + after, [("name", len(before), len(before + name))])
        )
        sentences = " ".join(
            [rng.choice(_SHORT_SENTENCE_TEMPLATES)] * rng.randint(1, 8)
        )
        examples.append(
            (
                " ".join(
                    [
                        *sample_context(),
                        _PLACEHOLDER.sub(expand, sentences),
                        *sample_context(),
                    ]
                ),
                [],
            )
        )
    return examples
