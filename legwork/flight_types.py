"""Flight service types supported in search requests."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, lit, try_element_at, when

# IATA schedule service type codes. I and N are not assigned.
FLIGHT_TYPES = {
    "A": "Additional cargo or mail flight",
    "B": "Additional passenger shuttle",
    "C": "Passenger charter",
    "D": "General aviation",
    "E": "Special government flight",
    "F": "Scheduled cargo or mail flight",
    "G": "Additional passenger flight",
    "H": "Cargo or mail charter",
    "J": "Scheduled passenger flight",
    "K": "Training flight",
    "L": "Passenger and cargo charter",
    "M": "Scheduled mail-only flight",
    "O": "Charter with special handling",
    "P": "Non-revenue flight",
    "Q": "Scheduled flight with passengers and cargo in the cabin",
    "R": "Additional flight with passengers and cargo in the cabin",
    "S": "Scheduled passenger shuttle",
    "T": "Technical test",
    "U": "Scheduled passenger service by surface vehicle",
    "V": "Scheduled cargo or mail service by surface vehicle",
    "W": "Military flight",
    "X": "Technical stop",
}

# Searched when a workbook selects no known type.
DEFAULT_TYPES = ["F", "H", "J", "L"]
FREIGHTER_TYPES = ["A", "F", "H", "M", "V"]
PASSENGER_TYPES = ["B", "C", "G", "J", "L", "Q", "R", "S", "U"]


def is_known_type(code_col: str) -> Column:
    return col(code_col).isNotNull() & col(code_col).isin(*FLIGHT_TYPES)


def type_description(code_col: str) -> Column:
    """Look up the description of a service type code. Unknown codes return null."""
    return try_element_at(
        create_map(*map(lit, chain(*FLIGHT_TYPES.items()))), col(code_col)
    )


def service_category(code_col: str) -> Column:
    """Classify a service type as 'freighter' or 'passenger'. Types with no commercial capacity return null."""
    code_col = col(code_col)
    return when(code_col.isin(FREIGHTER_TYPES), "freighter").when(
        code_col.isin(PASSENGER_TYPES), "passenger"
    )
