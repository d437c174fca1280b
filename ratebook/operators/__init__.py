"""Business rules implemented as DataFrame transformations, independent of table storage.

`keyed`, `numbering`, `skew`, `spans`, `timeline` and `components` are the generic building blocks.
Functions that detect hot keys, assign ids or materialize a result trigger Spark jobs when called.
"""
