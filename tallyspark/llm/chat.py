"""Write conversations of typed parts as training strings, and read them back.

Each turn becomes ``<|turn|>role<|text|>body<|end|>``. A visitor goes through a
message's parts in order: the text up to the next attachment is joined, escaped and written, so that a
control string cannot hide in pieces, and each image, audio or document part becomes a numbered placeholder ``<|image:0|>``, with its
reference and the number of tokens it expands to recorded beside the string.

Control strings inside texts and roles, those of this template and of other
common ones, get a backslash after their first character, and backslashes are
doubled, so reading back restores every text exactly.

Null texts, roles and part lists count as empty. Rows with the same turn number
stay separate turns, ordered by role, then content; exact repeats are kept.
An empty table gives an empty result. Only the columns named are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,ref:string,units:double>"
ATTACHMENT = "struct<slot:int,kind:string,ref:string,tokens:bigint>"

# Tokens that one unit of an attachment expands to: an image patch row, a second of sound, a page.
TOKENS_PER_UNIT = {"image": 16.0, "audio": 25.0, "document": 512.0}

# Starts of control strings of common chat templates, split where the escape goes.
CONTROL = r"(<)(?=\||/?s>|<SYS>>|</SYS>>|/?(?:start|end)_of_turn>)|(\[)(?=/?INST\])"


def escape(text: Column) -> Column:
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, CONTROL, r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_part(text: Column) -> Column:
    """A message that is plain text, as a list of one part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("units")))


def _visit(parts: Column) -> Column:
    """Flatten parts into (body, attachments); unknown kinds keep their text."""
    empty = F.struct(F.lit("").alias("body"), F.array().cast("array<string>").alias("texts"),
                     F.array().cast(f"array<{ATTACHMENT}>").alias("attachments"))
    rate = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])

    def step(done: Column, part: Column) -> Column:
        slot = F.size(done["attachments"])
        attached = part["kind"].isin(*TOKENS_PER_UNIT)
        placeholder = F.concat(F.lit("<|"), part["kind"], F.lit(":"), slot.cast("string"), F.lit("|>"))
        record = F.struct(slot.alias("slot"), part["kind"].alias("kind"), part["ref"].alias("ref"),
                          F.ceil(F.coalesce(part["units"], F.lit(1.0)) * F.element_at(rate, part["kind"])).alias("tokens"))
        text = F.coalesce(part["text"], F.lit(""))
        return F.struct(
            F.when(attached, F.concat(done["body"], escape(F.array_join(done["texts"], "")), placeholder)).otherwise(done["body"]).alias("body"),
            F.when(attached, F.array().cast("array<string>")).otherwise(F.concat(done["texts"], F.array(text))).alias("texts"),
            F.when(attached, F.concat(done["attachments"], F.array(record)))
            .otherwise(done["attachments"]).alias("attachments"))

    return F.aggregate(F.coalesce(parts, F.array().cast(f"array<{PART}>")), empty, step,
                       lambda done: F.struct(F.concat(done["body"], escape(F.array_join(done["texts"], ""))).alias("body"),
                                             done["attachments"].alias("attachments")))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation from (conv_id, turn, role, parts).

    formatted: the training string; loss_spans: start and length, in characters,
    of each assistant body; attachments: (turn position, slot, kind, ref, tokens).
    """
    turns = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), _visit(F.col("parts")).alias("v"))
    head = F.concat(F.lit("<|turn|>"), escape(F.col("role")), F.lit("<|text|>"))
    turns = turns.select("conv_id", "turn", "role", "v", head.alias("head"),
                         F.concat(head, F.col("v.body"), F.lit("<|end|>")).alias("piece"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "piece")
    through = F.sum(F.length("piece").cast("bigint")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = turns.withColumns({"position": F.row_number().over(order), "start": through - F.length("piece")})
    span = F.struct((F.col("start") + F.length("head")).alias("start"), F.length("v.body").cast("bigint").alias("length"))
    attached = F.transform("v.attachments", lambda a: F.struct(
        (F.col("position") - 1).alias("turn"), a["slot"].alias("slot"), a["kind"].alias("kind"), a["ref"].alias("ref"),
        a["tokens"].alias("tokens")))
    return (placed.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("position", "piece"))).alias("pieces"),
                 F.sort_array(F.collect_list(F.when(F.col("role") == "assistant", span))).alias("loss_spans"),
                 F.sort_array(F.flatten(F.collect_list(attached))).alias("attachments"))
            .select("conv_id", F.array_join(F.col("pieces.piece"), "").alias("formatted"), "loss_spans", "attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a training string as structs (role, text), escapes undone."""
    pieces = F.split(formatted, r"<\|end\|>")
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        unescape(F.regexp_extract(p, r"(?s)^<\|turn\|>(.*?)<\|text\|>", 1)).alias("role"),
        unescape(F.regexp_replace(p, r"(?s)^<\|turn\|>.*?<\|text\|>", "")).alias("text")))


def read_loss(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
