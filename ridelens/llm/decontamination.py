"""Benchmark decontamination by template canonicalisation, using only built-in Spark functions.

Numbers, names and units are replaced with typed placeholders, so questions that differ only in
those values share a template. Template windows are hash-joined to the benchmark windows, and the
slot values determine whether an alignment is a re-parameterised copy or a coincidental match.

Fixed-size Bloom filters built from the benchmark are broadcast, and only windows that pass them
are shuffled. Matches are grouped by document, so a widely shared passage does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    arrays_zip,
    bit_or,
    bool_or,
    broadcast,
    col,
    collect_set,
    concat_ws,
    explode,
    explode_outer,
    expr,
    flatten,
    least,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ridelens.llm.corpus import filter_by_keys, row_key, clean_text
from ridelens.session import checkpoint_dataframe

# Words never contain angle brackets, so they cannot collide with these placeholders.
NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English numerals, and units of length, mass, volume, time, money and proportion.
NUMERALS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
hundred thousand million billion dozen""".split()
_COUNTED_UNITS = (
    """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard
mile acre gram kilogram ton ounce pound lb liter litre gallon pint cup second minute hour day week
month year dollar cent euro degree""".split()
)
_OTHER_UNITS = (
    "mm cm m km ft foot feet inch inches mg g kg oz ml l mph kph percent".split()
)
UNITS = [*_COUNTED_UNITS, *(f"{unit}s" for unit in _COUNTED_UNITS), *_OTHER_UNITS]

_WORD = r"\p{IsAlphabetic}+|\p{Nd}+(?:[.,]\p{Nd}+){0,8}"
_PROBE_WORDS = 5
# Twenty hash bits select the Bloom filter row. Keys are sparse so Spark stores only used rows.
_BLOOM_ROW_MASK = 0xFFFFF000


@dataclass(frozen=True)
class OverlapSettings:
    """Thresholds for detecting contamination.

    A window spans ``window`` words, or the whole item if shorter. Items under ``min_item_words``
    never match, since any overlap could be coincidental. A document is contaminated if its matching
    windows cover ``min_words`` words of one item, or a ``min_share`` fraction of that item.
    """

    window: int = 8
    min_item_words: int = 4
    min_words: int = 13
    min_share: float = 0.7


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return each document ``key`` and ``item_id`` pair that meets the contamination threshold.

    ``matched_words`` counts how many of the ``item_words`` are covered, and ``verbatim_words`` how
    many by windows with unchanged values. Items are deduplicated by text, keeping the smallest id.
    """
    index = checkpoint_dataframe(_item_windows(benchmark, settings))
    widths = [width for (width,) in index.select(size("shape")).distinct().collect()]
    matches = _document_windows(docs, index, widths or [settings.window]).join(
        index, "hash"
    )
    window_variants = array(
        _lowercase_words("written"),
        _build_template("written", _lowercase_words("written")),
    )
    matches = matches.filter(array_contains(window_variants, col("window")))
    alignments = _align_matches(
        matches.withColumn("found", _lowercase_words("written"))
    )

    def count_covered_words(positions: Column | str) -> Column:
        return size(array_distinct(flatten(collect_set(positions))))

    consistent_positions = when(_slots_are_consistent(col("pairs")), col("pairs.place"))
    overlaps = alignments.groupBy("key", "item").agg(
        count_covered_words(
            consistent_positions.otherwise(col("verbatim_places"))
        ).alias("matched_words"),
        count_covered_words("verbatim_places").alias("verbatim_words"),
    )
    threshold = least(
        lit(settings.min_words), settings.min_share * col("item.item_words")
    )
    return overlaps.filter(col("matched_words") >= threshold).select(
        "key", "item.item_id", "item.item_words", "matched_words", "verbatim_words"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return ``doc_id`` and a ``contaminated`` flag for each row of ``docs``.

    ``matched_words`` is the largest overlap with any item, ``leaked_items`` is a comma-separated
    list of item ids, and ``reparameterised`` indicates whether values were changed. Matching
    tolerates differences in case and punctuation. Null and empty texts in either table never
    match. Only the id and text columns are read.
    """
    item_ids = sort_array(collect_set("item_id")).cast("array<string>")
    leaks = find_overlaps(docs, benchmark, settings).groupBy("key")
    leaks = leaks.agg(
        F.max("matched_words").cast("long").alias("matched_words"),
        array_join(item_ids, ",").alias("leaked_items"),
        bool_or(col("matched_words") > col("verbatim_words")).alias("reparameterised"),
    )
    contaminated = col("matched_words").isNotNull().alias("contaminated")
    return (
        docs.select(row_key().alias("key"))
        .join(leaks, "key", "left")
        .select(
            "key.doc_id",
            contaminated,
            "matched_words",
            "leaked_items",
            "reparameterised",
        )
        .fillna({"matched_words": 0, "leaked_items": "", "reparameterised": False})
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag and return the rest unchanged."""
    contaminated_keys = (
        find_overlaps(docs, benchmark, settings).select("key").distinct()
    )
    return filter_by_keys(docs, contaminated_keys, "anti")


def _tokenize(text: Column | str) -> Column:
    """Split text into words and numbers, preserving case."""
    # Normalise the sharp s: uppercasing expands it to two letters, which lowercasing does not undo.
    return regexp_extract_all(replace(text, lit("ß"), lit("ss")), lit(_WORD), 0)


def _lowercase_words(raw_words: str) -> Column:
    return transform(raw_words, lambda word: lower(word))


def _build_template(
    raw_words: str, words: Column | str, encode: Callable[[str], Column] = lit
) -> Column:
    """Replace numbers, names and units in the lowercase ``words`` with placeholders.

    ``encode`` must match the encoding of ``words``. Any capitalised word is treated as a name,
    regardless of position, so a passage's template does not depend on the surrounding text.
    """
    units = list(map(encode, UNITS))
    numerals = list(map(encode, NUMERALS))

    def canonicalise_word(raw_word: Column, word: Column) -> Column:
        unit_or_number = when(word.isin(units), encode(UNIT)).otherwise(encode(NUMBER))
        # Range checks against the characters after "z" and "9" let most words skip the regex.
        return (
            when(word.isin(units + numerals), unit_or_number)
            .when(raw_word.between("a", "{"), word)
            .when(raw_word < ":", encode(NUMBER))
            .when(raw_word.rlike(r"^\p{Lu}\p{Ll}"), encode(NAME))
            .otherwise(word)
        )

    return zip_with(raw_words, words, canonicalise_word)


def _item_windows(benchmark: DataFrame, settings: OverlapSettings) -> DataFrame:
    """Index every ``window`` of each item's words and of its template, with and without name slots.

    A template window must be at least half literal text; otherwise any list of names or numbers
    would match any other.
    """
    items = benchmark.groupBy(clean_text().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    word_count = size("words")
    width = least(size("words"), lit(settings.window))
    item = struct(
        "item_id", xxhash64("text").alias("digest"), word_count.alias("item_words")
    )
    slot_count = regexp_count(array_join("window", ""), lit("<"))
    return (
        items.withColumn("spelling", explode(array("text", lower("text"))))
        .withColumn("written", _tokenize("spelling"))
        .withColumn("words", _lowercase_words("written"))
        .filter(word_count >= settings.min_item_words)
        .select(
            item.alias("item"),
            "words",
            _build_template("written", "words").alias("template"),
        )
        .withColumn("offset", explode(sequence(lit(1), word_count - width + 1)))
        .select(
            "item",
            "offset",
            F.slice("template", "offset", width).alias("shape"),
            F.slice("words", "offset", width).alias("original"),
        )
        .withColumn("window", explode(array("original", "shape")))
        .filter(2 * slot_count <= size("window"))
        .distinct()
        .withColumn("codes", transform("window", lambda token: xxhash64(token)))
        .withColumn("hash", xxhash64("codes"))
    )


def _document_windows(
    docs: DataFrame, index: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return word and template windows that may be in the index, with raw words in ``written``.

    Short probes are taken at a fixed stride, so exactly one falls near the start of each window.
    Only windows whose probe passes the benchmark's Bloom filter are hashed and filtered in full.
    """
    probe_width = min(_PROBE_WORDS, *widths)
    stride = min(widths) - probe_width + 1
    probe_hash = xxhash64(F.slice("codes", "probe_start", probe_width))
    benchmark_probes = index.withColumn(
        "probe_start", _explode_range(1, stride)
    ).select(probe_hash.alias("hash"))

    template = _build_template("written", "words", lambda word: xxhash64(lit(word)))
    word_count = size("written")
    start = col("start")
    probes = (
        docs.select(row_key().alias("key"), _tokenize(clean_text()).alias("written"))
        .withColumn("words", transform("written", lambda word: xxhash64(lower(word))))
        .withColumn("forms", array("words", template))
        # A plain explode would make Spark evaluate "forms" again to check that it is non-empty.
        .withColumn("codes", explode_outer("forms"))
        .withColumn(
            "probe_start", _explode_range(1, word_count - probe_width + 1, stride)
        )
    )
    windows = (
        _apply_bloom_filter(probes.withColumn("hash", probe_hash), benchmark_probes)
        .withColumn("width", explode(lit(sorted(widths))))
        .withColumn(
            "start", _explode_range(col("probe_start") - stride + 1, col("probe_start"))
        )
        .filter(start.between(1, word_count - col("width") + 1))
        .withColumn("hash", xxhash64(F.slice("codes", start, "width")))
    )
    raw_words = F.slice("written", start, "width").alias("written")
    return _apply_bloom_filter(windows, index).select("key", start, "hash", raw_words)


def _explode_range(first: Column | int, last: Column | int, step: int = 1) -> Column:
    """Explode the inclusive range from ``first`` to ``last``; emit no rows if ``last < first``."""
    first, last = lit(first), lit(last)
    return explode(when(first <= last, sequence(first, last, lit(step))))


def _apply_bloom_filter(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Keep rows whose ``hash`` may be in ``reference``, using a Bloom filter with 64-bit rows."""
    bloom_row = col("hash").bitwiseAND(_BLOOM_ROW_MASK)
    bitmask = expr("shiftleft(1L, int(hash >> 58)) | shiftleft(1L, int(hash >> 52))")
    bloom_filter = reference.groupBy(bloom_row.alias("row")).agg(
        bit_or(bitmask).alias("bits")
    )
    might_contain = (bloom_row == col("row")) & (
        bitmask.bitwiseAND(col("bits")) == bitmask
    )
    return df.join(broadcast(bloom_filter), might_contain).drop("row", "bits")


def _align_matches(matches: DataFrame) -> DataFrame:
    """Collect aligned word ``pairs`` by document, item and relative offset.

    Each group has at most one pair per item word.
    """
    is_verbatim = col("found") == col("original")
    word_pairs = posexplode(arrays_zip("shape", "original", "found")).alias(
        "step", "pair"
    )
    position = col("offset") + col("step")
    return (
        matches.select(
            "key", "item", "start", "offset", is_verbatim.alias("verbatim"), word_pairs
        )
        .groupBy("key", "item", col("start") - col("offset"))
        .agg(
            collect_set(col("pair").withField("place", position)).alias("pairs"),
            collect_set(when(col("verbatim"), position)).alias("verbatim_places"),
        )
    )


def _slots_are_consistent(pairs: Column) -> Column:
    """Check that each value is substituted consistently and that distinct names stay distinct."""

    def count_distinct(word_pairs: Column, *fields: str) -> Column:
        values = transform(
            word_pairs, lambda pair: concat_ws(" ", *(pair[f] for f in fields))
        )
        return size(array_distinct(values))

    name_pairs = F.filter(pairs, lambda pair: pair["shape"] == NAME)
    is_consistent = count_distinct(pairs, "shape", "original") == count_distinct(
        pairs, "shape", "original", "found"
    )
    return is_consistent & (
        count_distinct(name_pairs, "found") == count_distinct(name_pairs, "original")
    )
