"""Generic DataFrame transformations with no applicant or student logic. Each works with ``DataFrame.transform``."""
