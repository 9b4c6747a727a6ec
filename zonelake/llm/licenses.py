"""Finding license notices anywhere in documents, with built-in functions only.

Templates are cut into pieces of 1, 2, 4 or 8 shingles, the largest scale that they can fill. Texts
are cut into overlapping windows at each scale, so wide that any piece lies wholly in one of them.
MinHash bands of the windows retrieve the templates worth a look, and exact containment of the whole
template in that text decides.

A piece inside a window has a Jaccard similarity with it that cannot fall below a known floor. The
number of bands at each scale is derived from that floor and from the miss rate allowed. Shingles
that no template has are left out of the windows: this only raises the similarity, and it spares
nearly all ordinary text the hashing and the shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.llm.documents import ROW_KEY, doc_id, row_key, text_or_empty
from zonelake.llm.license_notices import create_notice_table
from zonelake.llm.text_counts import map_windows
from zonelake.storage.scratch import Workspace, materialize

SHINGLE_WORDS = 3
MAX_SCALE = 8
# The tables made from the templates are broadcast up to this many template shingles.
MAX_BROADCAST_SHINGLES = 100_000


@dataclass(frozen=True)
class LicenseScanConfig:
    """A template matches where `containment` of its distinct shingles stand close together.

    If a notice differs from its template only by replaced or missing words, the bands overlook it
    with a probability of at most `miss_rate`.
    """

    containment: float = 0.8
    miss_rate: float = 1e-4
    rows_per_band: int = 2

    def __post_init__(self) -> None:
        if not (
            0.5 < self.containment <= 1
            and 0 < self.miss_rate < 1
            and self.rows_per_band > 0
        ):
            raise ValueError(
                "containment must lie in (0.5, 1], and miss_rate between 0 and 1."
            )

    def bands(self, similarity: float) -> int:
        """How many bands two sets of this Jaccard similarity need in order to meet reliably."""
        if similarity >= 1:
            return 1
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(similarity**self.rows_per_band))
        )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    scan: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """For every row: `doc_id`, its sorted `licenses`, and the `matches` behind them.

    `templates` has the columns `license` and `text`, and defaults to common public notices. Case
    and punctuation are ignored, and a template of under three words never matches. A match gives
    the license, the `containment` and the first and last word, counted from 0, of the best place
    of one template; of equally good places the first. Where templates compete for the same words,
    as two versions of a license do, only the best are reported. Other texts get empty lists.
    """
    texts = docs.select(*row_key(), doc_id(), text_or_empty())
    templates = (
        create_notice_table(docs.sparkSession) if templates is None else templates
    )
    with Workspace(docs.sparkSession) as work:
        catalogue = work.save(_build_template_catalogue(templates))
        size = catalogue.agg(F.sum(F.size("sequence"))).first()[0] or 0
        small = F.broadcast if size <= MAX_BROADCAST_SHINGLES else lambda table: table
        pieces = work.save(_pieces(catalogue, scan))

        known = pieces.select("scale", F.explode("members").alias("shingle"))
        known = work.save(
            known.groupBy("shingle").agg(F.collect_set("scale").alias("scales"))
        )
        shingles = texts.select(
            *ROW_KEY, F.posexplode(_build_shingles("text")).alias("place", "shingle")
        )
        sightings = work.save(shingles.join(small(known), "shingle"))

        candidates = _find_lsh_candidates(sightings, pieces, small, scan)
        found = materialize(
            _resolve_overlapping_matches(
                _verify_candidates(candidates, sightings, catalogue, small, scan)
            )
        )
    matches = F.coalesce("matches", F.array())
    licenses = F.sort_array(F.array_distinct(matches["license"]))
    return (
        texts.drop("text")
        .join(found, ROW_KEY, "left")
        .select("doc_id", licenses.alias("licenses"), matches.alias("matches"))
    )


def _build_shingles(text: str) -> Column:
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
    return map_windows(
        words, SHINGLE_WORDS, lambda window, _: F.concat_ws(" ", *window)
    )


def _build_template_catalogue(templates: DataFrame) -> DataFrame:
    shingled = templates.select(
        "license", _build_shingles("text").alias("sequence")
    ).distinct()
    return shingled.filter("license IS NOT NULL AND size(sequence) > 0").withColumns(
        {
            "template": F.monotonically_increasing_id(),
            "size": F.size(F.array_distinct("sequence")),
        }
    )


def _pieces(catalogue: DataFrame, scan: LicenseScanConfig) -> DataFrame:
    """The `members` of each piece, and how many are `intact` in the best piece of any match."""
    length, scale = F.size("sequence"), F.col("scale")
    scales = F.lit([2**power for power in range(MAX_SCALE.bit_length())])
    scaled = catalogue.withColumn(
        "scale", F.array_max(F.filter(scales, lambda s: s <= length))
    )
    starts = F.array_union(
        F.sequence(F.lit(0), length - scale, scale), F.array(length - scale)
    )
    members = F.transform(
        starts, lambda at: F.array_distinct(F.slice("sequence", at + 1, scale))
    )
    # The spoilt shingles are shared out among the pieces that do not overlap.
    spoilt = F.floor(
        (length - F.ceil(scan.containment * length)) / F.floor(length / scale)
    )
    cut = scaled.select("template", "scale", spoilt.alias("spoilt"), F.explode(members))
    return cut.selectExpr(
        "template",
        "scale",
        "col AS members",
        "greatest(size(col) - spoilt, 1) AS intact",
    )


def _find_lsh_candidates(
    sightings: DataFrame, pieces: DataFrame, small: Callable, scan: LicenseScanConfig
) -> DataFrame:
    """The texts and templates for which a window and a piece agree in a whole band."""
    floors = pieces.groupBy("scale").agg(
        F.min("intact"),
        F.expr("min(intact / (2 * scale - 1 + size(members) - intact))"),
    )
    scale, fewest_members, bands = F.col("scale"), F.lit(1), F.lit(1)
    for value, intact, similarity in floors.collect():
        fewest_members = F.when(scale == value, intact).otherwise(fewest_members)
        bands = F.when(scale == value, scan.bands(similarity)).otherwise(bands)

    def min_hash(row: int) -> Column:
        return F.array_min(
            F.transform("members", lambda s: F.xxhash64("band", F.lit(row), s))
        )

    def banded(sets: DataFrame, *owner: str) -> DataFrame:
        signature = F.xxhash64(scale, *map(min_hash, range(scan.rows_per_band)))
        by_band = sets.withColumn("band", F.explode(F.sequence(F.lit(1), bands)))
        return by_band.select(*owner, signature.alias("signature"))

    # Window n holds the `2 * scale - 1` places from `n * scale` on.
    numbers = F.expr("sequence((place + 1) DIV scale - 1, place DIV scale)")
    placed = sightings.withColumn("scale", F.explode("scales"))
    placed = placed.withColumn("window", F.explode(numbers))
    windows = placed.groupBy(*ROW_KEY, "scale", "window").agg(
        F.collect_set("shingle").alias("members")
    )
    promising = banded(windows.filter(F.size("members") >= fewest_members), *ROW_KEY)
    index = banded(pieces, "template").distinct()
    return (
        promising.join(small(index), "signature")
        .select(*ROW_KEY, "template")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame,
    sightings: DataFrame,
    catalogue: DataFrame,
    small: Callable,
    scan: LicenseScanConfig,
) -> DataFrame:
    """The best region of each candidate, if it contains enough of the template.

    Regions are three templates long and overlap by half.
    """
    members = catalogue.selectExpr(
        "template",
        "license",
        "size",
        "ceil(1.5 * size(sequence)) AS stride",
        "explode(array_distinct(sequence)) AS shingle",
    )
    shared = sightings.join(candidates, ROW_KEY).join(
        small(members), ["template", "shingle"]
    )
    placed = shared.withColumn("region", F.expr("explode(array(0, 1))"))
    placed = placed.withColumn("region", F.expr("region + place DIV stride"))
    regions = placed.groupBy(*ROW_KEY, "template", "license", "size", "region").agg(
        F.size(F.collect_set("shingle")).alias("shared"),
        F.sort_array(F.collect_set("place")).alias("places"),
    )
    match = F.struct(
        "places",
        "license",
        F.expr("shared / size AS containment"),
        F.expr("shared - (size - shared) AS merit"),
    )
    contained = regions.filter(F.col("shared") >= scan.containment * F.col("size"))
    best = F.max_by(match, F.struct("shared", -F.col("region")))
    return contained.groupBy(*ROW_KEY, "template").agg(best.alias("match"))


def _resolve_overlapping_matches(verified: DataFrame) -> DataFrame:
    """Each text's `matches`, without those that mostly lie on the words of a better one."""

    def is_outdone(match: Column) -> Column:
        def outdoes(other: Column) -> Column:
            common = F.size(F.array_intersect(match["places"], other["places"]))
            return (other["merit"] > match["merit"]) & (
                2 * common > F.size(match["places"])
            )

        return F.exists("found", outdoes)

    def reported(match: Column) -> Column:
        return F.struct(
            match["license"].alias("license"),
            match["containment"].alias("containment"),
            F.array_min(match["places"]).alias("first_word"),
            (F.array_max(match["places"]) + SHINGLE_WORDS - 1).alias("last_word"),
        )

    found = verified.groupBy(ROW_KEY).agg(
        F.sort_array(F.collect_list("match")).alias("found")
    )
    best = F.filter("found", lambda match: ~is_outdone(match))
    return found.select(*ROW_KEY, F.transform(best, reported).alias("matches"))
