"""Main content extraction for web pages, based on line-block text density.

Stripping the markup leaves lines of text with blank gaps at layout boundaries. The sum of line
lengths over a sliding window rises sharply at the start of the article and drops to zero at
its end.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytally.functions import ColumnOrName
from citytally.llm.arrays import run_start_mask, strings
from citytally.llm.markup import Line, strip_markup
from citytally.llm.tasks import apply_arrow_udf, sanitize_text


@dataclass(frozen=True)
class LineBlocks:
    """Text density extractor that uses a sliding window of `window` lines.

    A window is dense if it has at least `surge_chars` characters and at least `surge_share` of the
    page's peak density. The peak window always qualifies, so short articles are retained. Adjacent
    zones only need `surge_chars`, so long paragraphs do not cause an article's opening and closing
    sections to be dropped.
    """

    window: int = 3
    surge_chars: int = 80
    surge_share: float = 0.4

    def _reach(self, zones: Sequence[Sequence[Line]], peaks: np.ndarray) -> int:
        """Count how many zones the content extends past the first, given their peak densities.

        An article element is self-contained. Otherwise, stop at a low-density zone unless it has
        only headings or is in marked main content, where a headline of any length is included.
        """
        if zones[0][-1].in_article:
            return 0
        n_extra_zones = 0
        for index, zone in enumerate(zones[1:], 1):
            in_main = zone[-1].in_main
            in_article = zone[-1].in_article
            has_headline = in_main and any(line.tag == "h1" for line in zone)
            if not in_article and (has_headline or peaks[index] >= self.surge_chars):
                n_extra_zones = index
            elif not (in_main or all(line.is_heading for line in zone)):
                break
        return n_extra_zones

    def between_surge_and_dive(self, lines: Sequence[Line]) -> Sequence[Line]:
        """Return the lines from the first through the last dense zone, plus adjacent content."""
        if not lines:
            return lines
        # Pad with one window of blank lines before each zone and at the end of the page.
        is_zone_start = run_start_mask(np.array([line.zone for line in lines]))
        positions = np.cumsum(1 + self.window * is_zone_start)
        lengths = np.zeros(positions[-1] + 1 + self.window, np.int64)
        lengths[positions] = [len(line.text) for line in lines]
        window_sums = np.convolve(lengths, np.ones(self.window, np.int64), "valid")

        bounds = [*np.flatnonzero(is_zone_start), len(lines)]
        zones = [lines[start:stop] for start, stop in pairwise(bounds)]
        peak = window_sums.max()
        peaks = np.maximum.reduceat(window_sums[positions], bounds[:-1])
        dense_zones = np.flatnonzero(
            peaks >= min(max(self.surge_chars, self.surge_share * peak), peak)
        )
        first, last = dense_zones[0], dense_zones[-1]
        first -= self._reach(zones[first::-1], peaks[first::-1])
        last += self._reach(zones[last:], peaks[last:])
        return lines[bounds[first] : bounds[last + 1]]

    def main_text(self, html: str) -> str:
        """Return a page's main content blocks, separated by blank lines."""
        return "\n\n".join(
            line.text for line in self.between_surge_and_dive(strip_markup(html))
        )


def extract_main_text(
    pages: DataFrame, method: LineBlocks = LineBlocks(), *, html: ColumnOrName = "html"
) -> DataFrame:
    """Add each page's main `text` and its length in code points as `n_chars`, without a shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are
    removed. Null, empty or boilerplate-only HTML yields an empty string. Malformed HTML is parsed
    leniently in linear time. All windows tied for peak density count as content. Each row is
    processed independently.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [method.main_text(page) for page in strings(batch)], pa.string()
        )

    text = apply_arrow_udf(
        pages.sparkSession, extract_batch, "string", sanitize_text(html)
    )
    return pages.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )
