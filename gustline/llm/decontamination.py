"""Detect benchmark contamination in documents using SimHash fingerprints of sliding windows.

Each item uses the widest window that fits it from a fixed set of widths. Windows slide over
documents with a stride of a quarter of their width, and over items with a stride of one word, so
a copied item always shares a window with the document. Each of a fingerprint's 64 bits is a
majority vote over the window's word hashes.

Fingerprints are indexed by four 16-bit blocks. Two fingerprints within Hamming distance r differ
by at most r // 4 bits in some block, and the index includes all such variants of each block, so no
fingerprint within the radius is missed. Candidates are expanded to the item's exact length and
verified using weighted shingles. Only DataFrame operations are used; the corpus is never shuffled.
"""

import math
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.evaluation import computed_once
from gustline.llm.corpus import select_keyed_rows, select_keyed_texts
from gustline.sources.workspace import ScratchTables

SHINGLE_WORDS = 5

# Widths are odd so that the majority vote cannot tie.
_WINDOW_WIDTHS = (5, 7, 11, 15, 19, 25, 33, 43, 53, 63)
_BLOCKS, _BLOCK_BITS = 4, 16

# The JVM won't JIT-compile methods over 8,000 bytes. Spark starts a new method at each generator.
_VOTES_PER_METHOD = 22


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    radius: int = 7,
    index_rows: int = 2_000_000,
) -> DataFrame:
    """Return the best match per document and item: `item_id`, `start`, `end` and `similarity`.

    Rows also include the document's `key` and `doc_id`; rows of `docs` with the same id and text
    share one result. Words are lowercased runs of letters and digits, and positions are zero-based
    word offsets. `similarity` is the weighted Jaccard similarity of five-word shingles and is at
    least `threshold`. A shingle shared by n distinct items has weight 1 / n, so a common prompt
    alone does not match. Exact copies are always found; edited copies are found if any of their
    windows is within Hamming distance `radius`.

    `benchmark` has `item_id` and `text`. Items with fewer than five words, including null and
    empty ones, never match. At most `index_rows` rows are broadcast; a larger benchmark requires
    multiple passes over the documents.
    """
    if not 0 <= radius < 3 * _BLOCKS:
        raise ValueError(f"the radius must be 0 to {3 * _BLOCKS - 1}")
    flip_masks = [
        mask
        for mask in range(1 << _BLOCK_BITS)
        if mask.bit_count() <= radius // _BLOCKS
    ]
    rows_per_pass = max(1, index_rows // (_BLOCKS * len(flip_masks)))
    with ScratchTables(docs.sparkSession) as scratch:
        numbered = _assign_item_numbers(benchmark)
        items = scratch.table(
            _add_shingle_weights(numbered.select("item", "words").distinct())
        )
        fingerprints = scratch.table(_item_fingerprints(items, rows_per_pass))
        passes = fingerprints.groupBy("pass").agg(F.collect_set("width")).collect()
        matches = []
        for pass_id, widths in passes or [(0, _WINDOW_WIDTHS[:1])]:
            index = _build_index(
                fingerprints.filter(F.col("pass") == pass_id), flip_masks
            )
            candidates = _find_candidates(
                select_keyed_texts(docs), sorted(widths), index, radius
            )
            matches.append(
                scratch.table(_verify_candidates(candidates, items, threshold))
            )
        best = (
            reduce(DataFrame.union, matches)
            .join(
                numbered.select("item", "item_id").distinct().hint("rebalance"), "item"
            )
            .groupBy("key", "doc_id", "item_id")
            .agg(F.expr("min(struct(-similarity, start, end, similarity)) AS best"))
        )
        return scratch.result(
            best.select(
                "key", "doc_id", "item_id", "best.start", "best.end", "best.similarity"
            )
        )


def flag_contaminated(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, `n_items` and highest `similarity`.

    `passages` comes from `find_benchmark_passages`. Clean, empty and null texts get zeros.
    """
    match_stats = passages.groupBy("key").agg(
        F.expr("count(*) n"), F.expr("max(similarity) best")
    )
    joined = select_keyed_texts(docs).join(match_stats.hint("rebalance"), "key", "left")
    return joined.selectExpr(
        "doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "coalesce(best, 0) AS similarity",
    )


def drop_contaminated(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Drop documents that have a match in `passages`, preserving all input columns."""
    return select_keyed_rows(docs).join(passages, "key", "left_anti").select("row.*")


def _tokenize(text_col: str) -> Column:
    return F.array_remove(F.split(F.lower(text_col), r"[^\p{L}\p{N}]+"), "")


def _stride(width: int) -> int:
    return width // 4


def _shingles_sql(words_col: str) -> str:
    starts = f"sequence(1, greatest(1, size({words_col}) - {SHINGLE_WORDS - 1}))"
    shingle = f"array_join(slice({words_col}, start, {SHINGLE_WORDS}), ' ')"
    return f"array_distinct(transform({starts}, start -> {shingle}))"


def _assign_item_numbers(benchmark: DataFrame) -> DataFrame:
    """Return `item_id`, `words` and an `item` hash shared by items with identical words."""
    items = benchmark.select("item_id", computed_once(_tokenize("text")).alias("words"))
    return items.filter(F.size("words") >= SHINGLE_WORDS).withColumn(
        "item", F.xxhash64("words")
    )


def _add_shingle_weights(items: DataFrame) -> DataFrame:
    """Add `weights`: each item's shingles, weighted by inverse item frequency."""
    shingles = items.selectExpr("item", f"explode({_shingles_sql('words')}) AS shingle")
    weights = shingles.groupBy("shingle").agg(F.expr("1 / count(*) AS weight"))
    item_weights = (
        shingles.join(weights.hint("rebalance"), "shingle")
        .groupBy("item")
        .agg(F.expr("sort_array(collect_list(struct(shingle, weight))) AS weights"))
    )
    return items.join(item_weights, "item")


def _item_fingerprints(items: DataFrame, rows_per_pass: int) -> DataFrame:
    """Fingerprint each item at every `offset`, in passes of at most `rows_per_pass` rows."""
    width_exprs = (
        f"IF(size(words) >= {w + _stride(w) - 1}, {w}, 0)" for w in _WINDOW_WIDTHS
    )
    hashed = items.selectExpr(
        "item",
        "size(words) AS n_words",
        f"greatest({', '.join(width_exprs)}) AS width",
        "transform(words, word -> xxhash64(word)) AS hashes",
    )
    windows = hashed.selectExpr("*", "explode(sequence(0, n_words - width)) AS start")
    fingerprints = simhash(
        windows, _WINDOW_WIDTHS[-1], ["item", "n_words", "width", "start"]
    )
    # Rows are numbered per partition, and each partition is slightly smaller than a pass.
    n_parts = math.ceil(1.1 * windows.count() / rows_per_pass) or 1
    numbered = fingerprints.repartition(n_parts).withColumn(
        "number", F.monotonically_increasing_id()
    )
    pass_id_sql = f"number - (number & {(1 << 33) - 1}) % {rows_per_pass}"
    return numbered.selectExpr(
        "item",
        "n_words",
        "width",
        "start AS offset",
        "fingerprint",
        f"{pass_id_sql} AS pass",
    )


def simhash(windows: DataFrame, max_width: int, keep_cols: list[str]) -> DataFrame:
    """Return `keep_cols` and the SimHash `fingerprint` of `hashes[start:start + width]`.

    Votes for all 64 bits are counted in parallel by a carry-save adder tree: three terms of equal
    weight reduce to a sum and a carry of twice the weight. Each window is padded to 63 votes with
    equal numbers of ones and zeros, so the carry of weight 32 is the majority.
    """
    padding = [f"{-(i % 2)}L" for i in range(_WINDOW_WIDTHS[-1])]
    for positions in batched(range(max_width), _VOTES_PER_METHOD):
        votes = (
            f"coalesce(IF({i} < width, get(hashes, start + {i}), NULL), {padding[i]}) AS vote_{i}"
            for i in positions
        )
        windows = windows.selectExpr("*", *votes).withColumn(
            "start", computed_once(F.col("start"))
        )
    terms = {1: [f"vote_{i}" for i in range(max_width)] + padding[max_width:]}
    while 32 not in terms:
        names = {
            w: [f"sum_{w}_{i}" for i in range(len(exprs))] for w, exprs in terms.items()
        }
        columns = (
            f"{term} AS {name}" for w in terms for term, name in zip(terms[w], names[w])
        )
        windows, terms = windows.selectExpr(*keep_cols, *columns), {}
        for weight, pending in names.items():
            while len(pending) >= 3:
                a, b, c, *pending = pending
                terms.setdefault(weight, []).append(f"{a} ^ {b} ^ {c}")
                terms.setdefault(2 * weight, []).append(
                    f"({a} & {b}) | ({c} & ({a} | {b}))"
                )
            terms.setdefault(weight, []).extend(pending)
    return windows.selectExpr(*keep_cols, f"{terms[32][0]} AS fingerprint")


def _block_keys_sql() -> str:
    """Build SQL for a fingerprint's join keys, packing window width, block index and block bits."""
    keys = (
        f"shiftleft(bigint(width * {_BLOCKS} + {block}), {_BLOCK_BITS})"
        f" | (shiftright(fingerprint, {block * _BLOCK_BITS}) & {(1 << _BLOCK_BITS) - 1})"
        for block in range(_BLOCKS)
    )
    return f"explode(array({', '.join(keys)})) AS block"


def _build_index(fingerprints: DataFrame, flip_masks: list[int]) -> DataFrame:
    blocks = fingerprints.selectExpr("*", _block_keys_sql()).withColumn(
        "flip", F.explode(F.lit(flip_masks))
    )
    return blocks.selectExpr(
        "block ^ flip AS block", "fingerprint AS wanted", "item", "n_words", "offset"
    )


def _find_candidates(
    texts: DataFrame, widths: list[int], index: DataFrame, radius: int
) -> DataFrame:
    """Return the item-length `passage` around each window within `radius` of an item window."""
    hashed = texts.select(
        "key", "doc_id", computed_once(_tokenize("text")).alias("words")
    ).select(
        "*",
        computed_once(F.expr("transform(words, word -> xxhash64(word))")).alias(
            "hashes"
        ),
    )
    specs = ", ".join(
        f"struct({width} AS width, {_stride(width)} AS stride)" for width in widths
    )
    starts = (
        "IF(size(hashes) >= width, sequence(0, size(hashes) - width, stride), array())"
    )
    windows = hashed.selectExpr("*", f"inline(array({specs}))").selectExpr(
        "*", f"explode({starts}) AS start"
    )
    fingerprints = simhash(
        windows, widths[-1], ["key", "doc_id", "words", "width", "start"]
    )
    return (
        fingerprints.selectExpr("*", _block_keys_sql())
        .join(F.broadcast(index), "block")
        .filter(f"bit_count(fingerprint ^ wanted) <= {radius}")
        .withColumns(
            {
                "start": F.expr("greatest(start - offset, 0)"),
                "end": F.expr("least(start - offset + n_words, size(words))"),
            }
        )
        .selectExpr(
            "key",
            "doc_id",
            "item",
            "start",
            "end",
            "slice(words, start + 1, end - start) passage",
        )
    )


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    """Filter candidates by weighted Jaccard similarity. Shingles not in the item have weight 1."""
    shared = "aggregate(weights, 0D, (s, w) -> s + IF(array_contains(own, w.shingle), w.weight, 0))"
    total = "aggregate(weights, 0D, (s, w) -> s + w.weight)"
    similarity = F.expr(
        f"{shared} / ({total} + size(array_except(own, weights.shingle)))"
    )
    match_cols = ("key", "doc_id", "item", "start", "end")
    return (
        candidates.join(items.select("item", "weights"), "item")
        .select(
            *match_cols,
            "weights",
            computed_once(F.expr(_shingles_sql("passage"))).alias("own"),
        )
        .select(*match_cols, computed_once(similarity).alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )
