"""Detect benchmark contamination in a corpus, including questions whose numbers, names or units were changed.

Each text is normalized to a *template*: its lowercased tokens, with a typed placeholder for each number, name and unit.
Document and benchmark template windows are hash-joined. The slots of a matched passage must then be consistent:
a value repeated in the question must correspond to a value repeated in the passage, and vice versa.

Only built-in DataFrame functions are used. A single corpus scan computes just the prefix hash of each window. The few
documents with a hit are then tokenized again to compare full windows and their slots.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.tables import KeyedTable
from meterhouse.operators.joins import measure, materialize_join_side

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
# Number of leading tokens used to look up a window. Shorter questions are not evidence of contamination.
PREFIX_TOKENS = 5

_TOKEN = r"\p{L}[\p{L}\p{M}]*+|[0-9]++(?:[.,][0-9]++)*+|[%$€£¥°]"

# English numerals.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million""".split()
# Units of length, weight, volume, time, speed, money, proportion and temperature.
_UNITS = """mm cm m km meter meters metre metres centimeters kilometer kilometers kilometres inch inches ft foot feet
yard yards mile miles mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
ml liter liters litre litres gallon gallons ms sec seconds min minute minutes hour hours day days week weeks
month months year years mph kph $ € £ ¥ cent cents dollar dollars euro euros % percent ° degree degrees""".split()
# Common sentence starters in English questions. These are not treated as names when capitalized.
_SENTENCE_STARTERS = """a after all an and are as at before but by calculate can compute did do does each every find for from
give he her his how i if in is it its let not of on or she so suppose that the their then there these they this to
was we were what when where which while who why will with you""".split()


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    min_consistency: float = 0.75,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Flag benchmark matches by adding ``contaminated``, ``item_ids``, ``n_windows`` and ``reparameterised``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A passage is the set of windows matching one item at one
    offset; an item shorter than ``window`` tokens is a single window. Consistency is the smaller of the two sides'
    distinct slot value counts divided by the number of distinct value pairs, so a one-to-one mapping scores 1.
    A passage matches if any window is verbatim, or if it meets ``min_consistency`` and has a window in which at most
    half the tokens are placeholders.

    Null, empty and short texts are never flagged, and long texts are searched in full. Null items and items under five
    tokens never match, and duplicate items count once. Each document row is evaluated independently, even if its id is
    null or duplicated. An empty benchmark flags nothing, and empty input produces empty output.
    """
    keyed = KeyedTable(documents, id_column, text_column)
    matches = _find_benchmark_matches(
        keyed.select(text=text_column), benchmark, window, min_consistency
    )
    output_columns = {
        "contaminated": F.col("n_windows").isNotNull(),
        "item_ids": F.coalesce("item_ids", F.array()),
        "n_windows": F.coalesce("n_windows", F.lit(0)),
        "reparameterised": F.coalesce("reparameterised", F.lit(False)),
    }
    return keyed.unpack(keyed.attach(matches), output_columns)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    min_consistency: float = 0.75,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag and return the rest unchanged."""
    keyed = KeyedTable(documents, id_column, text_column)
    matches = _find_benchmark_matches(
        keyed.select(text=text_column), benchmark, window, min_consistency
    )
    return keyed.unpack(
        keyed.attach(matches.select("key", "n_windows")).filter(
            F.col("n_windows").isNull()
        ),
        {},
    )


def canonicalise(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with two aligned arrays: the lowercased ``words`` and their ``template``."""

    def to_template_token(token: Column, word: Column) -> Column:
        return (
            F.when(((word < ":") & (word >= "0")) | word.isin(_NUMBER_WORDS), NUMBER)
            .when(word.isin(_UNITS), UNIT)
            .when(
                (token != word)
                & ~word.isin(_SENTENCE_STARTERS)
                & (token != F.upper(token)),
                NAME,
            )
            .otherwise(word)
        )

    return (
        texts.withColumn("tokens", F.regexp_extract_all("text", F.lit(_TOKEN), 0))
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
        .withColumn("template", F.zip_with("tokens", "words", to_template_token))
        .drop("text", "tokens")
    )


def _find_benchmark_matches(
    texts: DataFrame, benchmark: DataFrame, window: int, min_consistency: float
) -> DataFrame:
    if window < PREFIX_TOKENS:
        raise ValueError(f"a window needs at least {PREFIX_TOKENS} tokens")
    item_windows = measure(_build_benchmark_windows(benchmark, window))
    matches = _find_candidate_windows(texts, item_windows.rows).join(
        item_windows.side(), "template"
    )

    aligned_tokens = F.arrays_zip("template", "item_words", "words")
    slots = F.filter(
        aligned_tokens, lambda token: token["template"].isin(NUMBER, NAME, UNIT)
    )
    passages = matches.groupBy(
        "key", "item_id", (F.col("start") - F.col("item_start")).alias("offset")
    ).agg(
        F.size(F.collect_set("start")).alias("n_windows"),
        F.max(F.col("words") == F.col("item_words")).alias("verbatim"),
        F.max(F.size(slots) * 2 <= F.size("template")).alias("worded"),
        F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"),
    )
    n_distinct = F.least(
        *[
            F.size(F.array_distinct(F.col("slots")[side]))
            for side in ("item_words", "words")
        ]
    )
    is_consistent = F.col("worded") & (n_distinct >= min_consistency * F.size("slots"))
    has_changed_slots = F.col("slots.item_words") != F.col("slots.words")
    return (
        passages.filter(F.col("verbatim") | is_consistent)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.sum("n_windows").alias("n_windows"),
            F.max(is_consistent & has_changed_slots).alias("reparameterised"),
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Build sliding windows over each item's original and lowercased text, so lowercased copies also match."""
    items = canonicalise(
        benchmark.select(
            "item_id", F.explode(F.array("text", F.lower("text"))).alias("text")
        )
    )
    last_start = F.greatest(F.size("words") - window + 1, F.lit(1))
    return (
        items.filter(F.size("words") >= PREFIX_TOKENS)
        .withColumn("item_start", F.explode(F.sequence(F.lit(1), last_start)))
        .select(
            "item_id",
            "item_start",
            F.slice("template", "item_start", window).alias("template"),
            F.slice("words", "item_start", window).alias("item_words"),
        )
        .distinct()
    )


def _find_candidate_windows(texts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return ``start``, ``template`` and ``words`` for each window whose prefix hash matches a benchmark window."""
    prefixes = item_windows.select(
        _hash_prefix(F.col("template"), 1).alias("head"),
        F.size("template").alias("length"),
    ).distinct()
    doc_prefixes = _evaluate_once(
        F.col("template"),
        lambda tokens: F.transform(tokens, lambda _, i: _hash_prefix(tokens, i + 1)),
    )
    hits = (
        canonicalise(texts)
        .select("key", F.posexplode(doc_prefixes).alias("index", "head"))
        .join(materialize_join_side(prefixes), "head")
        .groupBy("key")
        .agg(
            F.collect_list(
                F.struct((F.col("index") + 1).alias("start"), "length")
            ).alias("hits")
        )
    )

    def extract_windows(doc: Column) -> Column:
        def slice_window(hit: Column) -> Column:
            slices = [
                F.slice(doc[name], hit["start"], hit["length"]).alias(name)
                for name in ("template", "words")
            ]
            return F.struct(hit["start"].alias("start"), *slices)

        return F.transform("hits", slice_window)

    candidates = canonicalise(texts.join(materialize_join_side(hits), "key"))
    return candidates.select(
        "key", F.inline(_evaluate_once(F.struct("template", "words"), extract_windows))
    )


def _hash_prefix(template: Column, start: Column | int) -> Column:
    return F.xxhash64(F.slice(template, start, PREFIX_TOKENS))


def _evaluate_once(value: Column, func) -> Column:
    """Evaluate ``value`` once per row for ``func``. Spark may otherwise inline it and recompute it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
