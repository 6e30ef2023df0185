"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Nothing else in the library imports this package. Operators read only the columns they specify,
so inputs may contain additional columns.
"""

from quotemill.session import register_module_by_value

register_module_by_value(__name__)
