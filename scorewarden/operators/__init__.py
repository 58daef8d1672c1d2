"""Table operators that take DataFrames and return DataFrames or a few fitted parameters.

Features and grouping columns (``by``) are passed as arguments, and NULL keys form their own group.
Two table layouts are used throughout:

* the **long form** has a ``feature`` name and its ``value``, NULL when missing;
* a **scored table** has a default probability ``score`` and the 0/1 label ``defaulted``.

Multi-pass operators checkpoint their intermediate results, so they trigger Spark jobs
eagerly when called.
"""
