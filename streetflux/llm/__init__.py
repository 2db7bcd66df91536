"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this package. All operators treat NULL text as empty and select the
columns they need by name, so extra columns do not affect them. Row-wise operators return one row
per input row. Operators that compare documents first apply ``corpus.ensure_unique_doc_ids``.
"""
