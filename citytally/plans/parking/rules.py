"""Business rules for the parking report."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from hashlib import sha256

# Maps each county spelling found on tickets to its borough code.
COUNTY_CODES = {
    **dict.fromkeys(["NY", "MN"], 1),
    **dict.fromkeys(["BX", "BRONX"], 2),
    **dict.fromkeys(["BK", "BKLYN", "K", "KING", "KINGS"], 3),
    **dict.fromkeys(["Q", "QN", "QNS", "QU", "QUEEN"], 4),
    **dict.fromkeys(["R", "RICHMOND", "SI", "ST"], 5),
}

# Legacy reports mapped two spellings of Brooklyn (borough 3) to incorrect codes.
LEGACY_COUNTY_CODES = {**COUNTY_CODES, "K": 33, "BKLYN": 4}


@dataclass(frozen=True)
class ParkingRules:
    """Rules for filtering tickets and attributing them to segments.

    Attributes:
        years: The years to report.
        county_codes: Mapping of county spelling to borough code. Unmapped tickets are dropped.
        distinct_addresses: Count each address at most once per year.
        every_match: Count a ticket for every matching segment row, not just the lowest ID.
        equal_names_twice: With `every_match`, double-count rows whose label equals the full name.
    """

    years: tuple[int, ...] = (2015, 2016, 2017, 2018, 2019)
    county_codes: Mapping[str, int] = field(default_factory=COUNTY_CODES.copy)
    distinct_addresses: bool = False
    every_match: bool = False
    equal_names_twice: bool = False

    def fingerprint(self) -> str:
        """Return a deterministic SHA-256 hex digest of the rules."""
        return sha256(json.dumps(asdict(self), sort_keys=True).encode()).hexdigest()


CURRENT_RULES = ParkingRules()

LEGACY_RULES = ParkingRules(
    county_codes=LEGACY_COUNTY_CODES,
    distinct_addresses=True,
    every_match=True,
    equal_names_twice=True,
)
