"""Column expressions that serialise arbitrary text as well-formed XML."""

from functools import cache
from itertools import groupby
from xml.parsers import expat

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    regexp_replace,
    replace,
    transform,
)

from legwork.functions.columns import ColumnOrName
from legwork.functions.text import matches

DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>\n'

# Escape whitespace too, because XML parsers would otherwise normalise it.
_ESCAPE_SEQUENCES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}
_INVALID_CHARS_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"


def escape_xml(text: ColumnOrName) -> Column:
    """Escape text for XML, replacing null with an empty string and invalid XML characters with U+FFFD."""
    result = regexp_replace(coalesce(text, lit("")), _INVALID_CHARS_PATTERN, "\ufffd")
    for character, entity in _ESCAPE_SEQUENCES.items():
        result = replace(result, lit(character), lit(entity))
    return result


@cache
def _name_char_pattern(before: str) -> str:
    """Build a regex class of the characters expat accepts in a name after ``before``, excluding the colon."""

    def is_valid_name_char(code_point: int) -> bool:
        try:
            return chr(code_point) not in ": \t\r\n" and bool(
                expat.ParserCreate().Parse(f"<{before}{chr(code_point)}/>", True)
            )
        except expat.ExpatError:
            return False

    spans = [
        list(code_points)
        for is_valid, code_points in groupby(range(0xD800), is_valid_name_char)
        if is_valid
    ]
    return "[" + "".join(f"\\u{span[0]:04X}-\\u{span[-1]:04X}" for span in spans) + "]"


def is_valid_xml_name(text: ColumnOrName) -> Column:
    """Check whether a string is a valid XML attribute name, with an optional namespace prefix."""
    name_pattern = f"{_name_char_pattern('')}{_name_char_pattern('a')}*"
    return matches(text, f"{name_pattern}(?::{name_pattern})?")


def attribute(name: ColumnOrName, value: ColumnOrName) -> Column:
    return concat(lit(" "), name, lit('="'), escape_xml(value), lit('"'))


def element(
    tag: str, *children: ColumnOrName, attributes: ColumnOrName | None = None
) -> Column:
    """Build an XML element from children and attributes that are already serialised."""
    attributes = lit("") if attributes is None else coalesce(attributes, lit(""))
    return concat(lit(f"<{tag}"), attributes, lit(">"), *children, lit(f"</{tag}>"))


def text_element(tag: str, text: ColumnOrName) -> Column:
    return element(tag, escape_xml(text))


def text_elements(tag: str, texts: ColumnOrName) -> Column:
    """Serialise each array item as an XML element and concatenate the results."""
    return array_join(transform(texts, lambda text: text_element(tag, text)), "")
