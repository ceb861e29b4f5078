"""Column expressions for deriving display names from email addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citytally.functions import ColumnOrName
from citytally.functions.text import collapse_spaces


def in_domain(address: ColumnOrName, domain: str) -> Column:
    """Check whether the address ends with exactly `@domain`."""
    return F.endswith(address, F.lit("@" + domain))


def display_name(address: ColumnOrName, domain: str) -> Column:
    """Convert the local part to a capitalised name: `ilo.r.d'orl@...` becomes `Ilo R D'orl`."""
    local_part = F.substring_index(address, "@" + domain, 1)
    normalized = F.regexp_replace(collapse_spaces(local_part), r" ?\. ?", ".")
    dotted_name = F.when(local_part.rlike("[^!-~]"), normalized).otherwise(local_part)
    return F.initcap(F.replace(dotted_name, F.lit("."), F.lit(" ")))
