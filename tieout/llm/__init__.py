"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

The document operators take a DataFrame with ``doc_id`` and ``text``, and handle edge cases consistently:

- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Null and duplicate ``doc_id`` values are preserved; each row counts as a document.
- Extra columns never collide with output columns. Reports drop them, and filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

from tieout.operators.tasks import ship_with_tasks

ship_with_tasks(__name__)
