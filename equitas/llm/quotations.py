"""Chat formatting by quotation linking.

Messages often quote what they answer, line by line, each line led by one ``>``
per level of quotation.  A quoted line is looked up by the hash of its
normalised text among the lines that earlier messages of the same conversation
say themselves.  A message answers the one that it quotes most at the lowest
level of quotation.  Quotes of what nobody said before, such as pasted sessions
or words from elsewhere, belong to the message.  Messages that hang together by answers form a thread; the
output has each message without what it quotes from others, and reads in reply order when
sorted by ``conv_id``, ``thread`` and ``turn``.

Only built-in column functions are used.  A message with a null turn cannot be
placed: it answers nothing, is answered by nothing and is its own thread.  A
null text counts as empty, a null role as ``user``.  Repeated rows come out as
often as they came in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitas.sources.sinks import checkpoint_dir

#: Signs of quotation at the start of a line.
QUOTE = r"^[ \t]*>[> \t]*"
#: A line that only says whose words follow.
ATTRIBUTION = r".*\b(?:wrote|schrieb|escribió|a écrit)[ \t]*:[ \t]*"
#: Turns of a conversation that are searched together.
STRETCH = 1000
#: Stands for a removed line; Unicode keeps this code out of texts.
_REMOVED = "\uffff"
MESSAGE_FORMAT = "<|{role}|>\n{content}\n"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\r?\n")


def _level(line: Column) -> Column:
    """How many levels deep a line is quoted; 0 for a line of the message itself."""
    marks = F.regexp_extract(line, QUOTE, 0)
    return F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))


def _passage_hash(line: Column) -> Column:
    """Hash of a line without marks, case and differences of white space; null if nothing is left."""
    plain = F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, QUOTE, ""), r"\s+", " ")))
    return F.when(plain != "", F.xxhash64(plain))


def own_words(text: Column, known: Column) -> Column:
    """The message without quoted lines whose passage is ``known``, the empty quotes around them and their attributions."""

    def marked(line: Column) -> Column:
        return F.when(line.rlike(QUOTE) & F.array_contains(known, _passage_hash(line)), F.lit(_REMOVED)).otherwise(line)

    own, empty = F.array_join(F.transform(_lines(text), marked), "\n"), r"[ \t]*>[> \t]*"
    own = F.regexp_replace(own, rf"(?m)^{ATTRIBUTION}\n(?:(?:{ATTRIBUTION}|[> \t]*)\n)*+(?={_REMOVED})", "")
    own = F.regexp_replace(own, rf"(?m)^(?:{empty}\n)*+{_REMOVED}(?:\n(?:{_REMOVED}|{empty}$))*+(?:\n|\z)", "")
    return F.trim(F.regexp_replace(own, r"\n{3,}", "\n\n"))


def _passages(messages: DataFrame) -> DataFrame:
    """How many ``lines`` of a ``turn`` have a ``passage`` at a ``level``: a line, two neighbours, or all lines of the level."""
    lines = F.transform(
        _lines(F.col("text")),
        lambda x: F.struct(_level(x).alias("level"), _passage_hash(x).alias("passage"), x.rlike(f"^{ATTRIBUTION}$").alias("names")),
    )
    placed = messages.where("turn is not null").select("conv_id", "turn", F.filter(lines, lambda x: x.passage.isNotNull()).alias("all"))
    levels = placed.select("*", F.explode(F.array_distinct(F.transform("all", lambda x: x.level))).alias("level"))
    here = F.filter("all", lambda x: x.level == F.col("level"))
    told = F.transform(F.filter(here, lambda x: ~x.names), lambda x: x.passage)
    levels = levels.select("conv_id", "turn", "level", F.transform(here, lambda x: x.passage).alias("single"), told.alias("told"))
    rest = F.greatest(F.size("told") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("told", 1, rest), F.slice("told", 2, rest), lambda a, b: F.xxhash64(a, b))
    passages = F.concat("single", pairs, F.array(F.xxhash64(F.lit("all"), "told")))
    exploded = levels.select("conv_id", "turn", "level", F.explode(passages).alias("passage"))
    return exploded.groupBy("conv_id", "passage", "turn", "level").agg(F.count("*").alias("lines"))


def reply_links(messages: DataFrame) -> DataFrame:
    """By ``conv_id`` and ``turn`` of each quoting message: ``reply_to``, the turn it answers, and ``known``, the passages it quotes.

    A passage points to the latest earlier message that says it.  Those that
    the fewest messages say decide, since greetings and signatures tell little.
    """
    passages = _passages(messages).withColumn("stretch", F.floor(F.col("turn") / STRETCH))
    own = F.when(F.col("level") == 0, F.col("turn"))
    measures = {"said": F.max(own), "sayers": F.count(own), "lowest": F.min("level")}
    # Within a stretch of turns first, then over whole stretches, so that no window holds a long conversation.
    near = Window.partitionBy("conv_id", "passage", "stretch").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    far = Window.partitionBy("conv_id", "passage").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = passages.groupBy("conv_id", "passage", "stretch").agg(*(x.alias(name) for name, x in measures.items()))
    before = stretches.select(
        "conv_id", "passage", "stretch",
        F.max("said").over(far).alias("far_said"), F.sum("sayers").over(far).alias("far_sayers"), F.min("lowest").over(far).alias("far_lowest"),
    ).where("far_lowest is not null")
    quoted = passages.withColumns({name: x.over(near) for name, x in measures.items()}).where("level > 0")
    quoted = quoted.join(before, ["conv_id", "passage", "stretch"], "left").select(
        "conv_id", "turn", "level", "passage", "lines",
        F.coalesce("said", "far_said").alias("said"),
        (F.col("sayers") + F.coalesce("far_sayers", F.lit(0))).alias("sayers"),
        F.least("lowest", "far_lowest").alias("lowest"),
    )
    votes = quoted.where("lowest < level").groupBy("conv_id", "turn", "level", "said", "sayers")
    votes = votes.agg(F.sum("lines").alias("lines"), F.collect_set("passage").alias("known"))
    order = F.when(F.col("said").isNotNull(), F.struct(-F.col("level"), -F.col("sayers"), "lines", "said"))
    known = F.array_distinct(F.flatten(F.collect_list("known")))
    return votes.groupBy("conv_id", "turn").agg(F.max_by("said", order).alias("reply_to"), known.alias("known"))


def threads(links: DataFrame) -> DataFrame:
    """Add ``thread``, the turn that a chain of answers goes back to.

    Every step doubles how far each message looks back, so a chain of a
    thousand answers takes ten steps.
    """
    ends = links.withColumn("thread", F.col("reply_to")).checkpoint()
    while True:
        further = ends.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("further"))
        ends = ends.join(further, ["conv_id", "thread"], "left").checkpoint()
        moved = ends.where("further is not null").isEmpty()
        ends = ends.select("conv_id", "turn", "reply_to", F.coalesce("further", "thread").alias("thread"))
        if moved:
            return ends


def link_quotations(messages: DataFrame, template: str = MESSAGE_FORMAT) -> DataFrame:
    """Messages in reply order: ``content`` without quotes, ``reply_to``, ``thread`` and the ``formatted`` message.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns do not take part.
    """
    checkpoint_dir(messages.sparkSession)
    links = reply_links(messages).checkpoint()
    answers = threads(links.where("reply_to is not null").select("conv_id", "turn", "reply_to"))
    found = links.select("conv_id", "turn", "known").join(answers, ["conv_id", "turn"], "left")
    linked = messages.select("conv_id", "turn", "role", "text").join(found, ["conv_id", "turn"], "left")
    content, role = own_words(F.col("text"), F.col("known")), F.coalesce("role", F.lit("user"))
    before, between, after = (F.lit(x) for x in template.replace("{content}", "{role}").split("{role}"))
    formatted = F.concat(before, role, between, content, after)
    return linked.select(
        "conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", "role", "reply_to", content.alias("content"), formatted.alias("formatted")
    )
