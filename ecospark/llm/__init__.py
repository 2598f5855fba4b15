"""Operators that turn raw web text into training data for language models.

Functions sent to executors travel by value, so executors need not have the
package installed.
"""

import sys

from ecospark.session import ship_by_value

ship_by_value(sys.modules[__name__])
