"""Remove near-duplicate lines using an exact set-similarity join.

Each line is treated as a set of words. Candidates come from prefix filtering: with words in a
global order, rarest first, two sets with Jaccard similarity t must share a word within the first
1 - t of each. Length, positional and bitmap filters prune most other pairs, and the rest are
verified word by word. No filter has false negatives. All steps are DataFrame operations.

A line needs only one earlier match, so large groups avoid all-pairs comparison. Identical sets are
deduplicated to their first line, and most near duplicates match a leader of their prefix word.
"""

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.evaluation import computed_once
from gustline.llm.corpus import DOCUMENT_ORDER, select_keyed_rows, select_keyed_texts
from gustline.sources.workspace import ScratchTables

# Words are counted in a fixed number of hash buckets (cells). Collisions are harmless: they only
# overestimate a word's frequency, and any word order gives the same result.
_CELL_BITS = 18
_NUM_CELLS = 1 << _CELL_BITS
_WORD_CELL_EXPR = f"shiftrightunsigned(hash(word), {32 - _CELL_BITS})"

# Pack several cells into each row of counts so that the rows fit in Spark's fast hash map.
_CELLS_PER_ROW = 8

# A word is counted once per line. It is common if it reaches both this count and this fraction
# of the total count.
_COMMON_COUNT = 4096
_COMMON_SHARE = 1 / 20_000

# Size in bits of the single-hash Bloom filter that selects the sets and documents to re-read.
_FILTER_SLOTS = 1 << 23

# Combined word counts at which a pair is compared with 128- and 256-bit bitmaps instead of 64.
_LARGE_PAIR, _HUGE_PAIR = 135, 340

# Ranges of combined word count, as (start, exclusive end, number of bitmap columns needed).
_SIZE_BANDS = (
    (0, _LARGE_PAIR, 1),
    (_LARGE_PAIR, _HUGE_PAIR, 2),
    (_HUGE_PAIR, 1 << 32, 4),
)

_BITMAP_COLUMNS = ("bits", "bits_x", "bits_y", "bits_xy")

# Parquet would build a dictionary for each hash column, only to fall back to plain encoding.
# Hashes also compress too poorly to justify a heavier codec.
_PLAIN_ENCODING_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "compression": "snappy",
}


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove lines whose word-level Jaccard similarity to an earlier line is at least `threshold`.

    Lines are split on line feeds and words on ASCII whitespace, without normalization. Lines are
    ordered by `doc_id` (nulls last), then line number; an earlier line counts even if it is itself
    removed. Rows with the same ID get an arbitrary but deterministic order, and rows with the same
    ID and text count as one document. Blank lines are always kept.

    Returns `docs` with the remaining lines in `text`, the original line count in `n_lines`, and
    the zero-based numbers of the removed lines in `removed_lines`. Existing columns with those
    names are overwritten. A null text stays null and has no lines.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    texts = select_keyed_texts(docs)
    with ScratchTables(docs.sparkSession) as scratch:
        # Persist because tokenizing costs far more than reading the word hashes twice.
        lines = _hash_lines(texts).persist(StorageLevel.DISK_ONLY)
        try:
            levels, common_level = _compute_frequency_levels(lines)
            word_sets = scratch.table(
                _deduplicate_word_sets(
                    _compute_line_signatures(lines, levels, threshold_ratio)
                ),
                _PLAIN_ENCODING_OPTIONS,
            )
        finally:
            lines.unpersist()
        spans = scratch.table(
            _find_candidate_spans(word_sets, threshold_ratio, common_level),
            _PLAIN_ENCODING_OPTIONS,
        )
        candidates = scratch.table(
            _rank_candidates(word_sets, spans), _PLAIN_ENCODING_OPTIONS
        )
        line_texts = scratch.table(
            _read_lines(candidates, texts), _PLAIN_ENCODING_OPTIONS
        )
        duplicate_ids = _find_later_duplicates(
            candidates, line_texts, threshold_ratio, scratch
        ).hint("merge")
        lines_to_keep = scratch.result(
            _select_lines_to_keep(
                word_sets, candidates.join(duplicate_ids, "id", "left_semi")
            ),
            _PLAIN_ENCODING_OPTIONS,
        )
    return _filter_lines(docs, lines_to_keep)


def _normalize_whitespace(column: str) -> Column:
    whitespace_chars = "\t\v\f\r"
    # Searching binary is several times faster than searching a string.
    contains_checks = (
        F.contains(F.col(column).cast("binary"), F.lit(c.encode()))
        for c in whitespace_chars
    )
    needs_normalizing = F.array_contains(F.array(*contains_checks), True)
    return F.when(
        needs_normalizing,
        F.translate(column, whitespace_chars, " " * len(whitespace_chars)),
    ).otherwise(F.col(column))


def _lookup_table(spark: SparkSession, values: np.ndarray) -> Column:
    """Return a constant array as a scalar subquery.

    A literal would be printed in every plan description, many of which the session retains, and
    would be sent to each task as one object per element.
    """
    list_array = pa.ListArray.from_arrays([0, len(values)], values)
    return spark.createDataFrame(pa.table({"values": list_array})).scalar()


def _quantize_count(count: float | np.ndarray) -> np.ndarray:
    """Quantize a count to a logarithmic level that fits in seven bits."""
    return np.minimum(127, 2.5 * np.log2(np.maximum(count, 1))).astype(np.int8)


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return each non-blank line's location (`place`), set `digest` and short hashes (`words`)."""
    lines = F.posexplode(F.split("text", "\n")).alias("number", "line")
    # Prepending a space puts the empty token first, so it can be sliced off without a search.
    distinct_hashes_sql = (
        "array_distinct(transform(split(' ' || line, ' '), word -> xxhash64(word)))"
    )
    return (
        texts.withColumn("text", _normalize_whitespace("text"))
        .select("doc_id", "key", lines)
        .filter("trim(line) != ''")
        .selectExpr(
            f"struct({DOCUMENT_ORDER}, number) AS place",
            f"slice({distinct_hashes_sql}, 2, octet_length(line)) AS words",
        )
        # A float keeps a hash's leading bits in half the space. Only the filters read these
        # values, and there a collision can only overestimate similarity.
        .selectExpr(
            "place",
            "xxhash64(sort_array(words)) AS digest",
            "CAST(words AS array<float>) AS words",
        )
    )


def _compute_frequency_levels(lines: DataFrame) -> tuple[np.ndarray, int]:
    """Return each cell's quantized word count and the minimum level of a common word."""
    hashes = lines.selectExpr("explode(words) AS word").selectExpr(
        f"{_WORD_CELL_EXPR} AS hash"
    )
    # Consecutive row numbers avoid slot collisions in Spark's fast hash map.
    n_rows = _NUM_CELLS // _CELLS_PER_ROW
    column_idx_sql = (
        f"shiftright(hash, {n_rows.bit_length() - 1}) & {_CELLS_PER_ROW - 1}"
    )
    cells = hashes.selectExpr(
        f"hash & {n_rows - 1} AS row", f"shiftleft(1L, {column_idx_sql}) AS bit"
    )
    sums = (F.expr(f"sum(shiftright(bit, {n}) & 1)") for n in range(_CELLS_PER_ROW))
    row_ids, *totals = cells.groupBy("row").agg(*sums).toArrow().columns
    counts = np.zeros(_NUM_CELLS, np.int64)
    for n, total in enumerate(totals):
        counts[n * n_rows + row_ids.to_numpy()] = total.to_numpy()
    return _quantize_count(counts), int(
        _quantize_count(max(_COMMON_COUNT, counts.sum() * _COMMON_SHARE))
    )


def _compute_line_signatures(
    lines: DataFrame, levels: np.ndarray, threshold: Fraction
) -> DataFrame:
    """Return each hashed line's `place` with the digest, size, prefix and bitmap of its word set."""
    p, q = threshold.as_integer_ratio()

    def build_bitmap_sql(name: str, mask: int, min_pair_size: int = 0) -> str:
        """Build SQL for a 64-bit parity bitmap of the words that have all `mask` bits set."""
        # A shift uses only the low six bits of the shift amount.
        toggle_bit_sql = "bits ^ shiftleft(1L, word)"
        if not mask:
            return f"aggregate(words, 0L, (bits, word) -> {toggle_bit_sql}) AS {name}"
        merge_sql = (
            f"(bits, word) -> IF((word & {mask}) = {mask}, {toggle_bit_sql}, bits)"
        )
        is_needed = f"{p + q}L * size(words) >= {p * min_pair_size}"
        return f"IF({is_needed}, aggregate(words, 0L, {merge_sql}), 0L) AS {name}"

    # Encode each word as its hash with the high byte replaced by its frequency level. All hashes
    # in a cell share their high byte, so a single XOR does the replacement.
    high_bytes = np.arange(_NUM_CELLS, dtype=np.int32) >> (_CELL_BITS - 8)
    xor_masks = _lookup_table(lines.sparkSession, (high_bytes ^ levels) << 24)
    sort_key_sql = f"hash(word) ^ coalesce(get(levels, {_WORD_CELL_EXPR}), 0)"
    return (
        lines.withColumn("levels", xor_masks)
        .selectExpr(
            "place",
            "digest",
            f"sort_array(transform(words, word -> {sort_key_sql})) AS words",
        )
        .selectExpr(
            "place",
            "digest",
            "size(words) AS size",
            f"slice(words, 1, int(size(words) * {q - p}L DIV {q}) + 1) AS prefix",
            build_bitmap_sql("bits", 0),
            build_bitmap_sql("bits_x", 64, _LARGE_PAIR),
            build_bitmap_sql("bits_y", 128, _HUGE_PAIR),
            build_bitmap_sql("bits_xy", 192, _HUGE_PAIR),
        )
    )


def _deduplicate_word_sets(lines: DataFrame) -> DataFrame:
    """Keep the first line of each distinct word set and assign it a new `id`."""
    line_struct = F.struct("place", "size", "prefix", "bits_x", "bits_y", "bits_xy")
    return (
        lines.groupBy("digest", "bits")
        .agg(F.min(line_struct).alias("first"))
        .select(F.monotonically_increasing_id().alias("id"), "bits", "first.*")
    )


def _min_difference_sql(n_columns: int) -> str:
    """Build SQL for a bitmap lower bound on the symmetric difference size of sets `a` and `b`."""
    all_, x, y, xy = (f"(a.{name} ^ b.{name})" for name in _BITMAP_COLUMNS)
    terms = {
        1: (all_,),
        2: (f"{all_} ^ {x}", x),
        4: (f"{all_} ^ {x} ^ {y} ^ {xy}", f"{x} ^ {xy}", f"{y} ^ {xy}", xy),
    }
    return " + ".join(f"bit_count({term})" for term in terms[n_columns])


def _candidate_filter_sql(threshold: Fraction, difference_sql: str) -> str:
    """Build the filters for postings `a` and `b`, assuming their word is the first the sets share."""
    p, q = threshold.as_integer_ratio()
    pair_size_sql = "(a.size + b.size)"
    bitmap_filter = f"{p + q}L * ({difference_sql}) <= {q - p}L * {pair_size_sql}"
    length_filter = f"{p}L * greatest(a.size, b.size) <= {q}L * least(a.size, b.size)"
    position_filter = f"{p + q}L * least(a.size - a.position, b.size - b.position) >= {p}L * {pair_size_sql}"
    # Apply the bitmap filter first because it prunes nearly all pairs.
    return f"{bitmap_filter} AND {length_filter} AND {position_filter}"


def _find_candidate_spans(
    word_sets: DataFrame, threshold: Fraction, common_level: int
) -> DataFrame:
    """Return, per set `id`, the `first` and `last` prefix positions that could produce a match.

    Semi-joins avoid materializing pairs. Each size band is joined separately, so a posting needs
    fewer comparisons and carries only the bitmap columns it uses. Sort-merge joins are forced
    because Spark estimates one posting per set and might otherwise broadcast them all.
    """
    p, q = threshold.as_integer_ratio()
    # Common words are always candidates, so give their postings negative salted keys to avoid skew.
    join_key = F.expr(
        f"IF(word < {common_level << 24}, word, hash(id) | shiftleft(1, 31))"
    )

    def find_band_candidates(start: int, end: int, n_columns: int) -> DataFrame:
        # Coalescing makes the columns non-nullable, which avoids null checks on every pair.
        non_null_columns = (
            f"coalesce({name}, 0) AS {name}"
            for name in ("id", "size", *_BITMAP_COLUMNS[:n_columns])
        )
        postings = (
            word_sets.filter(
                f"{p + q}L * size >= {p * start} AND {p + q}L * size < {q * end}"
            )
            .selectExpr(*non_null_columns, "posexplode(prefix) AS (position, word)")
            .filter(f"{p + q}L * (size - position) >= {p * start}")
            .withColumn("word", F.coalesce(join_key, F.lit(0)))
        )
        filters = f"{_candidate_filter_sql(threshold, _min_difference_sql(n_columns))} AND a.size + b.size < {end}"
        join_condition = F.expr(
            f"a.word = b.word AND (a.word < 0 OR {filters} AND a.id != b.id)"
        )
        candidates = postings.alias("a").join(
            postings.hint("merge").alias("b"), join_condition, "left_semi"
        )
        return candidates.select("id", "position")

    candidates = reduce(
        DataFrame.union, (find_band_candidates(*band) for band in _SIZE_BANDS)
    )
    span_aggs = F.min("position").alias("first"), F.max("position").alias("last")
    return candidates.groupBy("id").agg(*span_aggs)


def _rank_candidates(word_sets: DataFrame, spans: DataFrame) -> DataFrame:
    """Join sets to their candidate spans and reassign `id` in ascending `place` order."""
    candidates = word_sets.filter(_might_contain(spans, "id")).join(spans, "id")
    return candidates.orderBy("place").withColumn("id", F.monotonically_increasing_id())


def _might_contain(keys: DataFrame, column: str = "key") -> Column:
    """Build a single-hash Bloom filter predicate for `keys[column]`; false positives are possible."""
    bit_idx_sql = f"(hash({column}) & {_FILTER_SLOTS - 1})"
    slot = F.expr(f"shiftright({bit_idx_sql}, 6)")
    bit_mask = F.expr(f"shiftleft(1L, {bit_idx_sql} & 63)")
    slots, bits = keys.groupBy(slot).agg(F.bit_or(bit_mask)).toArrow().columns
    bitset = np.zeros(_FILTER_SLOTS // 64, np.int64)
    bitset[slots.to_numpy()] = bits.to_numpy()
    return (
        F.get(_lookup_table(keys.sparkSession, bitset), slot).bitwiseAND(bit_mask) != 0
    )


def _read_lines(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the `line` text for each `id`, shuffling only documents that might contain one."""
    requested_lines = locations.groupBy("place.key").agg(
        F.expr("collect_list((id, place.number)) AS wanted")
    )
    return (
        texts.filter(_might_contain(locations.select("place.key")))
        .join(requested_lines.hint("rebalance"), "key")
        .select("wanted", computed_once(F.split("text", "\n")).alias("lines"))
        .select("lines", F.inline("wanted"))
        .selectExpr("id", "lines[number] AS line")
        .withColumn("line", _normalize_whitespace("line"))
    )


def _find_later_duplicates(
    candidates: DataFrame,
    line_texts: DataFrame,
    threshold: Fraction,
    scratch: ScratchTables,
) -> DataFrame:
    """Return the `id` of each set that is similar to an earlier one.

    The first pass compares each set only with the two leaders of each prefix word: the earliest
    set, and the earliest set with the word at its lowest position, which is typically the original
    of a group of near duplicates. The second pass compares the unmatched sets with all earlier
    sets that pass the filters.
    """
    p, q = threshold.as_integer_ratio()
    overlap_sql = "size(array_remove(array_intersect(split(x.line, ' '), split(y.line, ' ')), ''))"
    band_cases = (
        f"WHEN a.size + b.size < {end} THEN {_min_difference_sql(n_columns)}"
        for _, end, n_columns in _SIZE_BANDS
    )
    filters = _candidate_filter_sql(threshold, f"CASE {' '.join(band_cases)} END")

    def build_postings(word_sets: DataFrame) -> DataFrame:
        return (
            word_sets.select("*", F.posexplode("prefix").alias("position", "word"))
            .filter("position BETWEEN first AND last")
            .select("id", "size", *_BITMAP_COLUMNS, "position", "word")
        )

    def find_matches(later: DataFrame, earlier: DataFrame) -> DataFrame:
        join_condition = F.expr(f"a.word = b.word AND {filters} AND b.id < a.id")
        return (
            later.alias("a")
            .join(earlier.hint("merge").alias("b"), join_condition)
            .selectExpr("a.id AS later", "b.id AS earlier", "a.size + b.size AS total")
            .distinct()
            .join(line_texts.alias("x"), F.expr("x.id = later"))
            .join(line_texts.alias("y"), F.expr("y.id = earlier"))
            .filter(f"{p + q}L * {overlap_sql} >= {p}L * total")
            .selectExpr("later AS id")
        )

    postings = build_postings(candidates)
    # Packing (position, id) into one integer instead of a struct avoids a sort-based aggregation.
    sort_key_sql = "shiftleft(bigint(least(position, 1023)), 53) | id"
    leader_ids_sql = f"array_distinct(array(min(id), min_by(id, {sort_key_sql})))"
    leader_ids = (
        postings.groupBy("word")
        .agg(F.expr(leader_ids_sql).alias("ids"), F.count("*").alias("sets"))
        .filter("sets > 1")
        .select("word", F.explode("ids").alias("id"))
    )
    leader_postings = postings.join(
        leader_ids.hint("merge"), ["word", "id"], "left_semi"
    )
    leader_matches = scratch.table(find_matches(postings, leader_postings))
    # Force a sort-merge join: IDs compress so well that Spark would underestimate the table's size.
    unmatched = candidates.join(leader_matches.hint("merge"), "id", "left_anti")
    return leader_matches.union(find_matches(build_postings(unmatched), postings))


def _select_lines_to_keep(word_sets: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the `kept` line numbers per `key`: first occurrences with no earlier similar line."""
    locations = (
        word_sets.select("place")
        .union(duplicates.select("place"))
        .select("place.key", "place.number")
    )
    # A document's lines are spread across partitions, so map-side aggregation would save nothing.
    # Line numbers are XORed into 32-bit blocks, where a duplicate appears twice and cancels out.
    by_block = locations.repartition("key").groupBy(
        "key", F.expr("number & -32").alias("start")
    )
    bits = F.expr("bit_xor(shiftleft(1, number & 31)) AS bits")
    blocks = by_block.agg(bits, F.max("number").alias("last"))
    line_numbers_sql = (
        "filter(sequence(start, last), n -> bit_get(bits, n - start) = 1)"
    )
    return blocks.groupBy("key").agg(
        F.expr(f"flatten(collect_list({line_numbers_sql})) AS kept")
    )


def _filter_lines(docs: DataFrame, lines_to_keep: DataFrame) -> DataFrame:
    """Return `docs` with only blank lines and those listed in `lines_to_keep`."""
    joined = select_keyed_rows(docs).join(lines_to_keep.hint("merge"), "key", "left")
    with_lines = joined.select(
        "row", "kept", computed_once(F.split("row.text", "\n")).alias("lines")
    )
    line_numbers_sql = "IF(lines IS NULL, array(), sequence(0, size(lines) - 1))"
    unlisted_numbers_sql = f"array_except({line_numbers_sql}, coalesce(kept, array()))"
    with_lines = with_lines.withColumn(
        "gone", F.expr(rf"filter({unlisted_numbers_sql}, n -> lines[n] RLIKE r'\S')")
    )
    remaining_lines_sql = (
        f"transform(array_except({line_numbers_sql}, gone), n -> lines[n])"
    )
    updated_row = (
        F.col("row")
        .withField(
            "text",
            F.expr(
                f"IF(size(gone) = 0, row.text, array_join({remaining_lines_sql}, '\\n'))"
            ),
        )
        .withField("n_lines", F.expr("bigint(IF(lines IS NULL, 0, size(lines)))"))
        .withField("removed_lines", F.col("gone"))
    )
    return with_lines.select(updated_row.alias("row")).select("row.*")
