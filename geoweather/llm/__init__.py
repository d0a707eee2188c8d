"""Operations on text corpora for language-model training.

Each module holds one operation on a DataFrame of any size; ``queries``
applies them to a folder of tables (``documents``, ``pages``, ``benchmark``,
``labels``).  Nothing else in the library imports this package.
"""
