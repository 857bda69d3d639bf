"""Operators that prepare text for language-model training."""

import sys

from keyline.session import ship_code

ship_code(sys.modules[__name__])
