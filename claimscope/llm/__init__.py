"""Operators that prepare a text corpus for training language models.

Each module defines one operator, and ``queries`` applies them to the standard tables. Nothing else in the
library imports this package.

Row-wise operators return their input with result columns added. A result column replaces any input column
of the same name, and every input row, including duplicates, produces exactly one output row.
"""

from claimscope.execution import register_module_by_value

register_module_by_value(__name__)
