"""Source-address prefixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# After dropping trailing empty parts the address must still have two parts:
# the first run of dots has to be followed by something that is not a dot.
_TWO_PARTS = r"^[^.]*[.]+[^.]"


def ip_prefix(address: Column) -> Column:
    """The first two ASCII-dot separated parts joined by a dot, untrimmed
    (``' 10.5.3.4'`` gives ``' 10.5'``, ``'1..3'`` gives ``'1.'``); NULL when
    the address has fewer than two parts (``'10.'``, ``'::1'``, ``''``)."""
    return F.when(address.rlike(_TWO_PARTS), F.substring_index(address, ".", 2))
