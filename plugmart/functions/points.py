"""Parse coordinates from WKT points of the form 'POINT (lon lat)'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"-?\d++(?:\.\d++)?"
_POINT = rf"\APOINT \(({_NUMBER} {_NUMBER})\)\z"


def parse_coordinates(location: Column | str) -> dict[str, Column]:
    """Return ``longitude`` and ``latitude`` columns. Both are null if the point is malformed or out of range."""
    matched = F.regexp_extract(location, _POINT, 1)
    coordinates = F.when(matched != "", matched)
    longitude, latitude = (
        F.substring_index(coordinates, " ", index).cast("double") for index in (1, -1)
    )
    in_range = (F.abs(longitude) <= 180) & (F.abs(latitude) <= 90)
    return {
        "longitude": F.when(in_range, longitude),
        "latitude": F.when(in_range, latitude),
    }
