"""Chat formatting with typed content parts, in built-in expressions only.

A visitor turns each part of a message into text or into an attachment, which leaves a numbered
placeholder in the text::

    <turn role="user">
    What is in <image 1/> and <audio 2/>?</turn>
    <turn role="assistant">
    1 &lt; 2</turn>

Texts and roles are escaped as in XML, so nothing that a message says can pass for a marker, and
``read_turns`` gets everything back.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    floor,
    format_string,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructType

from tillhouse.llm.columns import let
from tillhouse.sources.workspace import materialize

PART_SCHEMA = """struct<type: string, text: string, uri: string,
    width: int, height: int, seconds: double, pages: int, tokens: bigint>"""

TURNS_PER_RECORD = 256

_OPEN = '<turn role="'
_OPEN_END = '">\n'
_CLOSE = "</turn>\n"
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
_DIGEST_COLUMN_NAMES = {"turns": "turns_sha256", "loss": "loss_sha256"}


@dataclass(frozen=True)
class PartVisitor:
    """What each type of part becomes, and how many tokens a model expands it to.

    A subclass handles another type by adding a ``visit_<type>`` method. A text part counts the
    ``tokens`` that it carries; if they are null or negative, they are estimated from its bytes. An
    attachment of unknown type or size counts ``fallback_tokens``.
    """

    bytes_per_token: int = 4
    patch_pixels: int = 28
    audio_tokens_per_second: int = 25
    tokens_per_page: int = 512
    fallback_tokens: int = 256

    def visit(self, part: Column) -> Column:
        """The segment for a part, by its type in any case. A part without a type is text."""
        kind = lower(coalesce(part["type"], lit("text")))
        methods = (name for name in dir(self) if name.startswith("visit_"))
        cases = (
            when(kind == m.removeprefix("visit_"), getattr(self, m)(part))
            for m in methods
        )
        return coalesce(*cases, self.attachment("file", part, lit(None)))

    def visit_text(self, part: Column) -> Column:
        """The escaped text itself."""
        text = escape(coalesce(part["text"], lit("")))
        estimate = ceil(octet_length(text) / self.bytes_per_token)
        tokens = when(part["tokens"] >= 0, part["tokens"]).otherwise(estimate)
        return _make_segment("text", text, tokens)

    def visit_image(self, part: Column) -> Column:
        """One token for each square patch."""
        across, down = (
            ceil(part[side] / self.patch_pixels) for side in ("width", "height")
        )
        return self.attachment("image", part, when(across > 0, across * down))

    def visit_audio(self, part: Column) -> Column:
        """Tokens at a fixed rate."""
        frames = (part["seconds"] * self.audio_tokens_per_second).try_cast(
            "decimal(15, 3)"
        )
        return self.attachment("audio", part, ceil(frames))

    def visit_document(self, part: Column) -> Column:
        """The same number of tokens for each page."""
        return self.attachment(
            "document", part, part["pages"].cast("long") * self.tokens_per_page
        )

    def attachment(self, kind: str, part: Column, tokens: Column) -> Column:
        """A segment that refers to the part's ``uri`` and keeps its text as a caption."""
        tokens = when(tokens > 0, tokens).otherwise(self.fallback_tokens)
        return _make_segment(kind, part["text"], tokens, part["uri"])


def format_conversations(
    messages: DataFrame,
    content: str = "text",
    visitor: PartVisitor = PartVisitor(),
    turns_per_record: int | None = None,
) -> DataFrame:
    """One record per ``conv_id``, from messages with an integer ``turn``, ``role`` and content.

    The content is a string or an array of structs with some fields of ``PART``. A record has the
    ``formatted`` text, ``expanded_tokens``, the ``attachments`` in order, and as ``loss_spans`` the
    assistant's texts, by ``start`` and ``length`` in code points and again in bytes.

    A record is one row, so it must fit a task. With ``turns_per_record`` a longer conversation is
    split by turn number into records, numbered in ``record``, that are built in different tasks.

    Null content, parts and roles are empty. Null turns come first, ties go by role and content,
    and repeated rows are each a turn. Null ids form one conversation. Other columns are ignored,
    and an empty table gives no records.
    """
    parts = col(content)
    if messages.select(content).schema[0].dataType == StringType():
        parts = array(struct(parts.alias("text")))
    record = zeroifnull(floor(col("turn") / lit(turns_per_record)))
    turns = messages.select(
        "conv_id", record.alias("record"), "turn", "role", parts.alias("parts")
    )
    all_fields = StructType.fromDDL(f"parts array<{PART_SCHEMA}>").fields
    turns = turns.to(StructType(turns.schema.fields[:-1] + all_fields))

    one_record = Window.partitionBy("conv_id", "record")
    opening = concat(lit(_OPEN), escape(coalesce("role", lit(""))), lit(_OPEN_END))
    flattened = concat(
        array(_make_segment("marker", opening, lit(1))),
        coalesce(transform("parts", lambda part: visitor.visit(part)), array()),
        array(_make_segment("marker", lit(_CLOSE), lit(1))),
    )
    by_turn = one_record.orderBy("turn", "role", "parts")
    segments = (
        turns.withColumn("position", row_number().over(by_turn))
        .select("*", posexplode(flattened).alias("index", "segment"))
        .select("conv_id", "record", "turn", "role", "position", "index", "segment.*")
    )

    so_far = one_record.orderBy("position", "index").rowsBetween(
        Window.unboundedPreceding, 0
    )
    attached = ~col("kind").isin("marker", "text")
    placeholder = format_string("<%s %d/>", "kind", "number")
    placed = (
        segments.withColumn("number", count_if(attached).over(so_far))
        .withColumn("piece", when(attached, placeholder).otherwise(col("text")))
        .withColumns({"length": length("piece"), "bytes": octet_length("piece")})
        .withColumns(
            {
                "start": F.sum("length").over(so_far) - col("length"),
                "byte_start": F.sum("bytes").over(so_far) - col("bytes"),
            }
        )
    )

    def in_order(chosen: Column, *fields: Column | str) -> Column:
        return sort_array(collect_list(when(chosen, struct(*fields))))

    learnt = (
        (col("role") == "assistant") & (col("kind") == "text") & (col("length") > 0)
    )
    reference = (
        "number",
        "kind",
        "uri",
        col("text").alias("caption"),
        "turn",
        "start",
        "tokens",
    )
    return placed.groupBy("conv_id", "record").agg(
        array_join(in_order(lit(True), "start", "piece")["piece"], "").alias(
            "formatted"
        ),
        in_order(learnt, "start", "length", "byte_start", "bytes").alias("loss_spans"),
        in_order(attached, *reference).alias("attachments"),
        F.sum("tokens").alias("expanded_tokens"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """The ``role`` and ``text`` of each turn in a formatted record. Placeholders stay."""

    def read(turn: Column) -> Column:
        halves = split(substr(turn, lit(len(_OPEN) + 1)), _OPEN_END, 2)
        return struct(
            unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text")
        )

    return transform(array_remove(split(formatted, _CLOSE), ""), read)


def loss_text(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """All the text under a record's loss mask, unescaped, with nothing in between."""

    def cut(data: Column) -> Column:
        pieces = transform(
            spans, lambda s: substring(data, s["byte_start"] + 1, s["bytes"])
        )
        return pieces.cast("array<string>")

    return unescape(array_join(let(col(formatted).cast("binary"), cut), ""))


def compute_digests(records: DataFrame) -> DataFrame:
    """What can be read back from each record, as sizes and SHA-256, to compare with its source."""
    return _hash_records(_parse_records(records).drop("record"))


def format_bounded_records(
    messages: DataFrame, turns_per_record: int, content: str = "text"
) -> DataFrame:
    """Formatted records of at most so many turns, even where turn numbers repeat or are null.

    Turns are numbered anew, with gaps, by a sort that spreads a conversation over the tasks. Its
    records ascend in ``record``, but where they are cut may differ between runs.
    """
    order = ("conv_id", "turn", "role", content)
    ranked = (
        messages.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    )
    numbered = ranked.withColumn("turn", monotonically_increasing_id())
    return format_conversations(numbered, content, turns_per_record=turns_per_record)


def round_trip(
    messages: DataFrame, content: str = "text", turns_per_record: int = TURNS_PER_RECORD
) -> DataFrame:
    """The ``digests`` of whole conversations, which are formatted and read back record by record.

    A long conversation goes through ``bounded_records``. Only the two strings read back from them
    meet in one task, which they must fit, because SHA-256 cannot be put together from pieces.
    """
    sizes = messages.groupBy(col("conv_id").alias("long_id")).count()
    long_ids = materialize(
        sizes.where(col("count") > turns_per_record).select("long_id")
    )
    is_long = messages["conv_id"].eqNullSafe(long_ids["long_id"])
    short, long = (messages.join(long_ids, is_long, how) for how in ("anti", "semi"))

    def whole(name: str) -> Column:
        joined = expr(f"listagg({name}) WITHIN GROUP (ORDER BY record)")
        return (joined if name in _DIGEST_COLUMN_NAMES else F.sum(name)).alias(name)

    read = _parse_records(format_bounded_records(long, turns_per_record, content))
    merged = read.groupBy("conv_id").agg(
        *map(whole, read.drop("conv_id", "record").columns)
    )
    return compute_digests(format_conversations(short, content)).unionByName(
        _hash_records(merged)
    )


def escape(text: Column) -> Column:
    """A text without the characters that markers are made of."""
    return reduce(lambda so_far, pair: replace(so_far, *map(lit, pair)), _ESCAPES, text)


def unescape(text: Column) -> Column:
    """The exact inverse of ``escape``."""
    undone = [pair[::-1] for pair in reversed(_ESCAPES)]
    return reduce(lambda so_far, pair: replace(so_far, *map(lit, pair)), undone, text)


def _parse_records(records: DataFrame) -> DataFrame:
    read = records.withColumns({"turns": parse_turns("formatted"), "loss": loss_text()})
    lines = transform(
        "turns", lambda t: format_string("%s\n%s\n", t["role"], t["text"])
    )
    return read.select(
        "conv_id",
        "record",
        size("turns").cast("long").alias("n_turns"),
        array_join(lines, "").alias("turns"),
        length("loss").cast("long").alias("loss_chars"),
        "loss",
        length("formatted").cast("long").alias("formatted_chars"),
        size("attachments").cast("long").alias("n_attachments"),
        "expanded_tokens",
    )


def _hash_records(read: DataFrame) -> DataFrame:
    hashed = read.withColumns({name: sha2(name, 256) for name in _DIGEST_COLUMN_NAMES})
    return hashed.withColumnsRenamed(_DIGEST_COLUMN_NAMES)


def _make_segment(
    kind: str, text: Column, tokens: Column, uri: Column | None = None
) -> Column:
    return struct(
        lit(kind).alias("kind"),
        text.alias("text"),
        lit(uri).cast("string").alias("uri"),
        tokens.cast("long").alias("tokens"),
    )
