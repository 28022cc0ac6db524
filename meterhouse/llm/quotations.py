"""Reconstruct reply-ordered conversations from threads with quoted messages, stripping the quotes.

Uses only built-in DataFrame functions. No step collects a whole conversation into a single task or row.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.tables import with_row_index
from meterhouse.operators.joins import join_group_aggregates
from meterhouse.session import materialize

_QUOTE_PREFIX = r"^(?:[ \t]{0,3}>)*+"
# As in Markdown, a code block ends at a bare fence of the same type and at least the same length, or at end of text.
_OPENING_FENCE = r" {0,3}+((?=(.))(?:`{3,}+(?![^`\n]*+`)|~{3,}+))"
_CLOSING_FENCE = r"\n {0,3}+\1\2*+[ \t]*+(?![^\n])"
_CODE_OR_LINE = rf"(?s)(?<![^\n])(?:{_OPENING_FENCE}.*?(?:{_CLOSING_FENCE}|\z)|[^\n]*+)"
# Matches the end of an email attribution line ("... wrote:") in English, German, French and Spanish.
_ATTRIBUTION = r"(?:\bwrote|\bwrites|\bschrieb[^:]{0,80}|a écrit|escribió) ?:\s*$"
_SENTENCE_END = r"[.!?]\s|\n[ \t]*\n"
_JUMPS_PER_PASS = 2


def link_quotes(turns: DataFrame) -> DataFrame:
    """Link messages to the ones they quote and return one row per message with its position in reply order.

    Expects the columns ``conv_id``, ``turn``, ``role`` and ``text``. Outside fenced code, lines prefixed with ``>``
    are quotes, and the number of markers is the nesting depth. Quotes and their attribution lines are stripped from
    ``text``; ``quote_depth`` is the maximum depth. Quoted sentences and lines are normalized to lowercase letters and
    digits and matched against earlier messages in the conversation. The source is the first message that contains
    the passage unquoted. A message's parent is the source quoted at the lowest depth, with ties broken by longest
    match, then by latest message. ``quoted_turn`` is that source's turn, and ``n_sources`` counts all sources.
    A message without a source replies to the previous message. ``position`` is the zero-based depth-first index in
    the reply tree, with siblings in turn order.

    Duplicate rows are dropped. Null turns sort last, and ties on turn are broken by role and a hash of the text.
    Rows with a null ``conv_id`` form one conversation. Null text is treated as empty, text without quotes is
    unchanged, and text is never truncated. Other columns are dropped, and empty input gives empty output.
    """
    deduplicated = turns.select(
        "conv_id", "turn", "role", F.ifnull("text", F.lit("")).alias("text")
    ).distinct()
    sort_keys = ["conv_id", F.col("turn").asc_nulls_last(), "role", F.xxhash64("text")]
    # Wrap the id in a struct to get a null-safe join key.
    messages = with_row_index(deduplicated, sort_keys, "number").withColumn(
        "thread", F.struct("conv_id")
    )
    messages = materialize(parse_quotes(messages))

    links = materialize(
        messages.select("thread", "number").join(
            _find_reply_parents(messages), "number", "left"
        )
    )
    thread_stats = links.groupBy("thread").agg(
        F.min("number").alias("first"),
        F.count("*").alias("size"),
        (F.count_if(F.col("original") != F.col("number") - 1) > 0).alias("branches"),
    )
    nodes = materialize(
        join_group_aggregates(links, thread_stats, ["thread"], "size", salt_by="number")
    )
    parent = F.when(
        F.col("number") > F.col("first"), F.coalesce("original", F.col("number") - 1)
    )
    positions = _compute_preorder_positions(
        nodes.filter("branches").select("number", "size", parent.alias("parent"))
    )
    return messages.join(nodes.join(positions, "number", "left"), "number").select(
        "conv_id",
        F.coalesce("position", F.col("number") - F.col("first")).alias("position"),
        "turn",
        "role",
        "text",
        "quote_depth",
        "quoted_turn",
        F.coalesce("n_sources", F.lit(0)).alias("n_sources"),
    )


def format_conversations(messages: DataFrame, messages_per_part: int = 64) -> DataFrame:
    """Render the output of :func:`link_quotes` as ``chat`` text, with a ``<|role|>`` line before each message.

    Long conversations are split across rows, numbered by ``part``. ``turns`` and ``quoted_turns`` list the messages
    in reply order. A null role is rendered as ``unknown``, and messages that are empty without quotes are skipped.
    """
    sorted_messages = F.sort_array(
        F.collect_list(F.struct("position", "turn", "quoted_turn", "role", "text"))
    )
    parts = messages.groupBy(
        "conv_id", F.floor(F.col("position") / messages_per_part).alias("part")
    ).agg(
        sorted_messages.alias("messages"),
        F.count_if(F.col("n_sources") > 0).alias("n_linked"),
    )
    rendered = F.transform(
        F.filter("messages", lambda message: message["text"] != ""),
        lambda message: F.format_string(
            "<|%s|>\n%s", F.ifnull(message["role"], F.lit("unknown")), message["text"]
        ),
    )
    return parts.select(
        "conv_id",
        "part",
        F.size("messages").cast("bigint").alias("n_messages"),
        "n_linked",
        F.col("messages.turn").alias("turns"),
        F.col("messages.quoted_turn").alias("quoted_turns"),
        F.array_join(rendered, "\n").alias("chat"),
    )


def parse_quotes(messages: DataFrame) -> DataFrame:
    """Strip quotes from ``text``, and add ``quote_depth`` and the hashed ``passages`` at each depth."""
    blocks = F.regexp_extract_all(
        F.replace("text", F.lit("\r\n"), F.lit("\n")), F.lit(_CODE_OR_LINE), 0
    )

    def parse_block(block: Column) -> Column:
        prefix = F.regexp_extract(block, _QUOTE_PREFIX, 0)
        depth = F.regexp_count(prefix, F.lit(">"))
        body = F.substr(block, F.length(prefix) + 1)
        return F.struct(depth.alias("depth"), body.alias("body"))

    def split_lines(block: Column) -> Column:
        return F.transform(
            F.split(block["body"], "\n"), lambda body: block.withField("body", body)
        )

    def is_content(line: Column, index: Column) -> Column:
        next_line = F.get("lines", index + 1)
        line_after_next = F.get("lines", index + 2)
        next_is_blank = (next_line["depth"] == line["depth"]) & (
            F.trim(next_line["body"]) == ""
        )
        next_depth = F.coalesce(
            F.when(next_is_blank, line_after_next["depth"]),
            next_line["depth"],
            F.lit(0),
        )
        return ~((next_depth > line["depth"]) & line["body"].rlike(_ATTRIBUTION))

    def hash_passages(depth: Column) -> Column:
        # Sentences still match when a quote is rewrapped; lines still match when punctuation is missing.
        lines = F.transform(
            "lines",
            lambda line: F.when(line["depth"] == depth, line["body"]).otherwise(""),
        )
        passages = F.concat(F.split(F.array_join(lines, "\n"), _SENTENCE_END), lines)
        normalized = F.transform(
            passages,
            lambda text: F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]+", "")),
        )
        return F.transform(
            F.array_except(normalized, F.array(F.lit(""))),
            lambda text: F.struct(
                depth.alias("depth"),
                F.xxhash64(text).alias("hash"),
                F.length(text).alias("chars"),
            ),
        )

    unquoted = F.btrim(
        F.array_join(F.filter("lines", lambda line: line["depth"] == 0)["body"], "\n"),
        F.lit(" \t\n"),
    )
    return (
        messages.withColumn(
            "lines",
            F.flatten(F.transform(F.transform(blocks, parse_block), split_lines)),
        )
        .withColumn("lines", F.filter("lines", is_content))
        .withColumn("quote_depth", F.array_max("lines.depth"))
        .withColumn(
            "passages",
            F.flatten(F.transform(F.array_distinct("lines.depth"), hash_passages)),
        )
        .withColumn(
            "text", F.when(F.col("quote_depth") > 0, unquoted).otherwise(F.col("text"))
        )
        .drop("lines")
    )


def _find_reply_parents(messages: DataFrame) -> DataFrame:
    """Return the parent (``original``) of each message that quotes earlier messages."""
    passages = messages.select("thread", "number", "turn", F.inline("passages"))
    is_quote = F.col("depth") > 0
    first_occurrences = passages.groupBy("thread", "hash").agg(
        F.min(F.when(~is_quote, F.col("number"))).alias("original"),
        F.min(F.when(~is_quote, F.col("turn"))).alias("quoted_turn"),
        F.count_if(is_quote).alias("quotes"),
    )
    sources = first_occurrences.filter(
        (F.col("quotes") > 0) & F.col("original").isNotNull()
    )
    return (
        join_group_aggregates(
            passages.filter(is_quote),
            sources,
            ["thread", "hash"],
            "quotes",
            salt_by="number",
        )
        .filter(F.col("original") < F.col("number"))
        .groupBy("number", "original", "quoted_turn")
        .agg((-F.min("depth")).alias("shallowness"), F.sum("chars").alias("chars"))
        .groupBy("number")
        .agg(
            F.max(F.struct("shallowness", "chars", "original", "quoted_turn")).alias(
                "best"
            ),
            F.count("*").alias("n"),
        )
        .select(
            "number", "best.original", "best.quoted_turn", F.col("n").alias("n_sources")
        )
    )


def _compute_preorder_positions(messages: DataFrame) -> DataFrame:
    """Compute each message's preorder ``position`` by pointer jumping over the Euler tour of its reply tree.

    In each jump, a tour element adds the count of its ``before`` element and doubles its pointer distance, so the
    number of passes is logarithmic in the conversation ``size``. Fully ranked conversations skip later passes.
    """
    max_size = messages.agg(F.max("size")).first()[0]
    if max_size is None:
        return messages.select("number", F.col("number").alias("position"))
    tour = materialize(_build_euler_tour(messages))
    completed = []
    distance = 1
    while distance < 2 * max_size:
        for _ in range(_JUMPS_PER_PASS):
            predecessors = tour.selectExpr(
                "stop AS before", "before AS further", "entered AS more"
            )
            tour = tour.join(predecessors, "before", "left").selectExpr(
                "stop",
                "size",
                "if(further >= 0, further, ~stop) AS before",
                "entered + ifnull(more, 0) AS entered",
            )
        tour = materialize(tour)
        distance = distance * 2**_JUMPS_PER_PASS
        completed.append(tour.filter(2 * F.col("size") <= distance))
        tour = tour.filter(2 * F.col("size") > distance)
    entry_visits = reduce(DataFrame.union, completed).filter("stop % 2 = 0")
    return entry_visits.selectExpr("stop div 2 AS number", "entered - 1 AS position")


def _build_euler_tour(messages: DataFrame) -> DataFrame:
    """Build the Euler tour of each reply tree, entering message n at ``stop`` 2n and exiting at 2n + 1.

    An element with no predecessor points to a unique negative sentinel, because null join keys would all be
    shuffled to one partition.
    """
    replies = with_row_index(
        messages.filter(F.col("parent").isNotNull()), ["parent", "number"], "rank"
    )
    siblings = replies.join(
        replies.selectExpr("parent", "rank + 1 AS rank", "number AS elder"),
        ["parent", "rank"],
    )
    last_replies = replies.groupBy(F.col("parent").alias("number")).agg(
        F.max("number").alias("last_reply")
    )
    nodes = messages.join(siblings.select("number", "elder"), "number", "left").join(
        last_replies, "number", "left"
    )
    return nodes.selectExpr(
        "size",
        """stack(2,
            2 * number, coalesce(2 * elder + 1, 2 * parent, ~(2 * number)), 1L,
            2 * number + 1, coalesce(2 * last_reply + 1, 2 * number), 0L
        ) AS (stop, before, entered)""",
    )
