"""Vehicle identification number rules (17 characters, check digit in position 9)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transliteration of VIN characters to values: digits are worth themselves,
# letters A-H 1-8, J-N 1-5, P 7, R 9, S-Z 2-9 (I, O and Q never occur).
VIN_VALUES = {
    **{str(d): d for d in range(10)},
    "A": 1, "B": 2, "C": 3, "D": 4, "E": 5, "F": 6, "G": 7, "H": 8,
    "J": 1, "K": 2, "L": 3, "M": 4, "N": 5, "P": 7, "R": 9,
    "S": 2, "T": 3, "U": 4, "V": 5, "W": 6, "X": 7, "Y": 8, "Z": 9,
}
# Weight of each of the 17 positions in the check sum.
VIN_WEIGHTS = [8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2]
VIN_ALPHABET = "0123456789ABCDEFGHJKLMNPRSTUVWXYZ"
VIN_PATTERN = r"^[0-9A-HJ-NPR-Z]{17}\z"

# translate() maps each VIN character to one digit character of its value.
_FROM = "".join(VIN_VALUES)
_TO = "".join(str(v) for v in VIN_VALUES.values())


def vin_check_digit(vin: Column) -> Column:
    """The check character computed from positions 1-8 and 10-17 ('X' for 10)."""
    digits = F.translate(vin, _FROM, _TO)
    total = None
    for i, w in enumerate(VIN_WEIGHTS):
        if w == 0:
            continue
        term = F.substring(digits, i + 1, 1).cast("int") * F.lit(w)
        total = term if total is None else total + term
    r = total % 11
    return F.when(r == 10, F.lit("X")).otherwise(r.cast("string"))


def vin_is_valid(vin: Column) -> Column:
    """17 allowed characters and a matching check digit; null-safe false."""
    ok = vin.rlike(VIN_PATTERN) & (F.substring(vin, 9, 1) == vin_check_digit(vin))
    return F.coalesce(ok, F.lit(False))
