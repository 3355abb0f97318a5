"""Tokenise XML responses inside Spark tasks.

Responses depend on the order of different tags, which Spark's XML reader does not preserve, so each
body is parsed with expat in the task that reads it. Order-dependent fields are computed in the same
task using cumulative sums over a batch of documents, which avoids shuffling every element. All
validation and business logic is left to Spark.
"""

from collections.abc import Iterator, Sequence
from itertools import chain
from xml.parsers import expat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

# Element and attribute names used in search service responses.
DETAIL_TAG = "itineraryFullDetail"
SOLUTION_TAG = "solution"
ENTRY_TAGS = ("carrier", "city", "airport", "aircraft")
ENTRY_ATTRIBUTES = (
    "code",
    "name",
    "shortName",
    "country",
    "city",
    "latitude",
    "longitude",
    "width",
)
OBSERVATION_ATTRIBUTES = {
    "flight": ("carrier", "number"),
    "leg": ("origin", "destination", "departure", "arrival"),
    "aircraft": ("name", "width"),
}

_DOCUMENTS_PER_CHUNK = 64


def _tokenise(
    bodies: Sequence[bytes | None], encoding: str | None
) -> tuple[list[str], list[dict], list[int]]:
    """Parse XML bodies into flat lists of element tags and attributes, plus the offsets that delimit each body."""
    tags, attributes, offsets = [], [], [0]

    def handle_start_element(tag: str, attrs: dict[str, str]) -> None:
        tags.append(tag)
        attributes.append(attrs)

    for body in bodies:
        parser = expat.ParserCreate(encoding)
        parser.StartElementHandler = handle_start_element
        try:
            parser.Parse(body or b"", True)
        except (expat.ExpatError, LookupError, ValueError):
            del tags[offsets[-1] :], attributes[offsets[-1] :]
        offsets.append(len(tags))
    return tags, attributes, offsets


class _Elements:
    """Flattened elements from a batch of XML bodies. Each public method returns one value per body."""

    def __init__(self, bodies: Sequence[bytes | None], encoding: str | None = None):
        tags, attributes, offsets = _tokenise(bodies, encoding)
        self._tags = pa.array(tags, pa.string())
        self._attributes = np.fromiter(attributes, object, len(attributes))
        self._bounds = np.array(offsets)
        self._index = np.arange(len(tags))
        self._root = np.repeat(self._bounds[:-1], np.diff(self._bounds))
        self._in_detail = self._latest(self._named(DETAIL_TAG)) >= self._root
        self._is_solution = self._in_detail & self._named(SOLUTION_TAG)
        cumulative_solutions = np.cumsum(self._is_solution)
        self._solution_id = cumulative_solutions - cumulative_solutions[self._root]

    def _named(self, *tags: str) -> np.ndarray:
        return pc.is_in(self._tags, pa.array(tags)).to_numpy(zero_copy_only=False)

    def _latest(self, mask: np.ndarray) -> np.ndarray:
        """Return the index of the last true value in ``mask`` at or before each element, or -1 if there is none."""
        return np.maximum.accumulate(np.where(mask, self._index, -1))

    def _offsets(self, mask: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._index[mask], self._bounds)

    def _lists(self, mask: np.ndarray, **fields: pa.Array | np.ndarray) -> pa.Array:
        """Group the elements selected by ``mask`` by body, as structs of their 1-based position and ``fields``."""
        fields = {"position": (self._index - self._root + 1)[mask], **fields}
        return pa.ListArray.from_arrays(
            self._offsets(mask), pa.record_batch(fields).to_struct_array()
        )

    def _values(
        self, chosen: np.ndarray, names: Sequence[str], absent: np.ndarray | None = None
    ) -> pa.Array:
        return pa.array(
            self._attributes[chosen],
            pa.struct(dict.fromkeys(names, pa.string())),
            mask=absent,
        )

    def well_formed(self) -> pa.Array:
        return pa.array(np.diff(self._bounds) > 0)

    def has_detail(self) -> pa.Array:
        return pa.array(np.diff(self._offsets(self._in_detail)) > 0)

    def solutions(self) -> pa.Array:
        return pa.array(np.diff(self._offsets(self._is_solution)))

    def elements(self) -> pa.Array:
        names = pa.array(list(chain.from_iterable(self._attributes)), pa.string())
        values = pa.array(
            list(chain.from_iterable(map(dict.values, self._attributes))), pa.string()
        )
        pairs = pa.StructArray.from_arrays([names, values], ["name", "value"])
        return self._lists(
            self._index >= 0,
            tag=self._tags,
            attributes=pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, self._attributes)]), pairs
            ),
            in_detail=self._in_detail,
            solution_id=self._solution_id,
        )

    def entries(self) -> pa.Array:
        mask = self._named(*ENTRY_TAGS)
        return self._lists(
            mask,
            kind=self._tags.filter(mask),
            given=self._values(mask, ENTRY_ATTRIBUTES),
        )

    def sightings(self) -> pa.Array:
        """Return each aircraft in a solution, with the flight and leg forward-filled within that solution."""
        mask = self._named("aircraft") & (self._solution_id > 0)
        solution_starts = self._latest(self._is_solution)[mask]
        latest_indices = {
            tag: self._latest(self._named(tag))[mask] for tag in OBSERVATION_ATTRIBUTES
        }
        filled_fields = {
            tag: self._values(
                indices, OBSERVATION_ATTRIBUTES[tag], absent=indices < solution_starts
            )
            for tag, indices in latest_indices.items()
        }
        return self._lists(mask, solution_id=self._solution_id[mask], **filled_fields)


def scan_bodies(documents: DataFrame, *array_cols: str) -> DataFrame:
    """Replace ``body`` with ``well_formed``, ``has_detail``, ``solutions`` and the requested array columns.

    ``array_cols`` may include 'elements', 'entries' and 'sightings'; these are empty for malformed XML.
    The output has one row per document. Binary bodies are decoded using their declared encoding;
    string bodies are already decoded, so their declared encoding is ignored.
    """
    encoding = "utf-8" if dict(documents.dtypes)["body"] == "string" else None
    extractors = {
        name: getattr(_Elements, name)
        for name in ("well_formed", "has_detail", "solutions", *array_cols)
    }
    added_fields = [
        StructField(name, from_arrow_type(extract(_Elements([])).type))
        for name, extract in extractors.items()
    ]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _DOCUMENTS_PER_CHUNK):
                chunk = batch.slice(start, _DOCUMENTS_PER_CHUNK)
                elements = _Elements(chunk["body"].to_pylist(), encoding)
                chunk = chunk.drop_columns(["body"])
                for name, extract in extractors.items():
                    chunk = chunk.append_column(name, extract(elements))
                yield chunk

    binary_df = documents.withColumn("body", col("body").cast("binary"))
    return binary_df.mapInArrow(
        parse_batches, StructType(documents.drop("body").schema.fields + added_fields)
    )
