"""Operators that turn raw pages and documents into training data for language models.

They share these conventions; each operator's docstring adds what is its own.

* Texts are read whole, however long. A null text is an empty one, and bytes that are not UTF-8
  become U+FFFD.
* There is one result row per input row, also for repeated rows and null ids, so an empty table
  gives an empty result.
* Other columns never influence a result. One that has the name of a result column is replaced.
* Random choices come from hashes or fixed seeds, so a retried task repeats itself.

Nothing else in the library depends on this package.
"""

from ridelens.session import register_module_by_value

register_module_by_value(__name__)
