"""Field parsers for series ids, series titles and postal addresses.

Each parser is a set of native Column expressions (substring, split, regular
expressions), so parsing runs inside whole-stage code generation on the
executors; no row goes through Python.  Malformed input gives NULL fields
instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from laborstat.functions.text import ColumnOrName, _col, blank_to_null, norm_key

# A well-formed series id: CE, a seasonal flag, then ten digits (an 8-digit
# industry code whose first two digits are the supersector, and a 2-digit
# data type).
SERIES_ID_PATTERN = r"^CE.[0-9]{10}$"

# A postal address: number, street up to the first comma, optional further
# comma parts (suites), city between the last two commas, two-letter state,
# zip as the last word.  Groups: number, street, city, state, zip.
ADDRESS_PATTERN = (
    r"^\s*(\d+)\s+([^,]*[^,\s][^,]*),(?:.*,)?\s*([^,]*[^,\s][^,]*),\s*([A-Za-z]{2})\s+(\S+)\s*$")


def series_id_parts(series_id: ColumnOrName) -> dict[str, Column]:
    """Seasonal flag and the three codes packed in a series id.

    Positions (1-based): 3 seasonal flag, 4-5 supersector, 4-11 industry
    (it includes the supersector digits), 12-13 data type.  An id that is not
    13 characters of that shape gives NULL for every part.
    """
    sid = norm_key(series_id)
    ok = sid.rlike(SERIES_ID_PATTERN)

    def part(start: int, length: int, cast: str | None = "bigint") -> Column:
        text = F.substring(sid, start, length)
        return F.when(ok, text.cast(cast) if cast else text)

    return {
        "seasonal": part(3, 1, None),
        "supersector_code": part(4, 2),
        "industry_code": part(4, 8),
        "data_type_code": part(12, 2),
    }


def title_parts(title: ColumnOrName) -> dict[str, Column]:
    """Data type, industry and seasonal label of a series title.

    The data type is the text before the first comma, the industry the text
    between the last two commas and the seasonal label the text after the
    last comma, each trimmed of spaces.  An industry name that itself holds
    commas keeps only its last piece.  Fewer than two commas gives NULLs.
    """
    pieces = F.split(_col(title), ",", -1)
    ok = F.size(pieces) >= 3

    def piece(index: int) -> Column:
        return F.when(ok, F.trim(F.try_element_at(pieces, F.lit(index))))

    return {"data_type": piece(1), "industry": piece(-2), "seasonal_label": piece(-1)}


def address_parts(addr: ColumnOrName) -> dict[str, Column]:
    """Street number, street, city, state and zip of a postal address.

    Text parts are trimmed with case unchanged; the number is an int.  An
    address that does not have the whole shape (NULL, empty, a PO box, no
    commas, no leading number) gives NULL for all five parts.
    """
    a = _col(addr)
    ok = a.rlike(ADDRESS_PATTERN)

    def group(i: int) -> Column:
        return F.when(ok, blank_to_null(F.regexp_extract(a, ADDRESS_PATTERN, i)))

    return {
        "str_no": F.when(ok, F.regexp_extract(a, ADDRESS_PATTERN, 1).try_cast("int")),
        "street": group(2),
        "city": group(3),
        "st": group(4),
        "zip": group(5),
    }
