"""Line similarity settings and the data passed from candidate generation to verification."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

# Columns holding the 64-bit words of a line's parity bitmap. Each distinct shingle flips one bit.
BITMAP_COLUMNS = [f"bits_{i}" for i in range(16)]


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH settings for lines.

    Lines match if their sets of `shingle_chars`-character shingles have a Jaccard similarity of at least `percent`.
    A pair with similarity s becomes a candidate with probability about 1 - (1 - s ** band_rows) ** bands. With the
    defaults, that is 0.995 at the threshold and 0.99998 at 0.9. Nine-character shingles rarely match by chance.
    """

    shingle_chars: int = 9
    percent: int = 80
    bands: int = 10
    band_rows: int = 4

    def __post_init__(self):
        if (
            min(self.shingle_chars, self.percent, self.bands, self.band_rows) < 1
            or self.percent > 100
        ):
            raise ValueError("All settings must be positive, and percent at most 100")

    @property
    def shingle_starts(self) -> str:
        """SQL for the shingle byte offsets into `chars`, the line encoded as UTF-32 for constant-time indexing."""
        return (
            f"sequence(1, greatest(length(chars) - {4 * self.shingle_chars - 1}, 1), 4)"
        )

    @property
    def shingle_hash(self) -> str:
        return f"xxhash64(substring(chars, start, {4 * self.shingle_chars}))"

    def shingles(self, content_column: str) -> str:
        """Return a SQL expression for the array of a line's shingle hashes."""
        hashes_sql = f"transform({self.shingle_starts}, start -> {self.shingle_hash})"
        return f"transform(array(encode({content_column}, 'UTF-32')), chars -> {hashes_sql})[0]"

    def allows(self, difference_size_sql: str) -> str:
        """Return a SQL threshold check for sets of `a_size` and `b_size`, given their symmetric difference size."""
        return f"{100 + self.percent}L * ({difference_size_sql}) <= {100 - self.percent}L * (a_size + b_size)"

    @property
    def bitmaps_allow(self) -> str:
        """SQL predicate for the bitmap filter (Sandes, Teodoro and Melo).

        It has no false negatives: the bitmaps' Hamming distance never exceeds the sets' symmetric difference size.
        """
        hamming_distance_sql = " + ".join(
            f"bit_count(a_{column} ^ b_{column})" for column in BITMAP_COLUMNS
        )
        return self.allows(f"greatest({hamming_distance_sql}, abs(a_size - b_size))")


class CandidateLines(NamedTuple):
    """Lines that are duplicated or share a bucket with another line. `node` is a 64-bit hash of the line.

    `places` has one row per occurrence: `doc_key`, `doc_id`, `line` and `node`. `profiles` has one row per distinct
    line that shares a bucket: `node`, the shared `buckets`, `content`, the shingle set `size` and `BITMAP_COLUMNS`.
    """

    places: DataFrame
    profiles: DataFrame
