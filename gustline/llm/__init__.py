"""Prepare text corpora for language model training: filter, deduplicate, scan and tokenize.

Operators take a DataFrame of documents with `doc_id` and `text`. Unless documented otherwise:

- null text is treated as empty, and a null `doc_id` is a valid id;
- rows with a duplicate id, text or both are separate documents, and each gets its own result;
- other columns never affect the result, regardless of their names;
- empty input produces empty output.

Nothing else in gustline imports this package.
"""

from gustline.shipping import register_module_by_value

register_module_by_value(__name__)
