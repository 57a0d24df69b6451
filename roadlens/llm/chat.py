"""Chat formatting: records of different layouts become one training format.

Each record is a JSON text. The sorted paths of its nested fields are hashed to
a fingerprint, which selects the layout's declared mapping to turns. The turns
are written with markers around them; marker-like strings inside a text are
escaped so that no text can end or start a turn, and can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role string, text string>>"


def _said(role: str, *paths: str) -> str:
    """SQL for a turn with the fields' texts, one under the other; null without any."""
    fields = ", ".join(f"nullif(get_json_object(record, '$.{p}'), '')" for p in paths)
    found = " or ".join(f"get_json_object(record, '$.{p}') is not null" for p in paths)
    return f"case when {found} then named_struct('role', '{role}', 'text', concat_ws('\\n', {fields})) end"


def _listed(field: str, role: str, text: str, speakers: dict[str, str]) -> str:
    """SQL for the turns of a list of messages; ``speakers`` has the layout's own names of roles."""
    read = f"from_json(get_json_object(record, '$.{field}'), 'array<struct<{role} string, {text} string>>')"
    name = f"coalesce(m.{role}, '')"
    if speakers:
        name = f"case m.{role} {' '.join(f"when '{own}' then '{usual}'" for own, usual in speakers.items())} else {name} end"
    return f"transform({read}, m -> named_struct('role', {name}, 'text', coalesce(m.{text}, '')))"


#: Layouts by the field paths that they may have; each maps a record to its turns.
LAYOUTS: dict[tuple[str, ...], str] = {
    ("messages[].content", "messages[].role"): _listed("messages", "role", "content", {}),
    ("conversations[].from", "conversations[].value"): _listed("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    ("completion", "prompt"): f"array({_said('user', 'prompt')}, {_said('assistant', 'completion')})",
    ("prompt", "response"): f"array({_said('user', 'prompt')}, {_said('assistant', 'response')})",
    ("prompt", "response", "system"): f"array({_said('system', 'system')}, {_said('user', 'prompt')}, {_said('assistant', 'response')})",
    ("instruction", "output"): f"array({_said('user', 'instruction')}, {_said('assistant', 'output')})",
    ("input", "instruction", "output"): f"array({_said('user', 'instruction', 'input')}, {_said('assistant', 'output')})",
}


def field_paths(record: Column) -> Column:
    """Sorted paths of a JSON record's fields; a list's items count as one,
    described by its first: ``messages[].role``."""
    def below(field: Column) -> Column:
        item = F.get_json_object(record, "$.messages[0]"), F.get_json_object(record, "$.conversations[0]")
        first = F.when(field == "messages", item[0]).when(field == "conversations", item[1])
        return F.coalesce(F.transform(F.json_object_keys(first), lambda k: F.concat(field, F.lit("[]."), k)), F.array(field))
    return F.array_sort(F.flatten(F.transform(F.json_object_keys(record), below)))


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, "\n"))


def to_turns(records: DataFrame) -> DataFrame:
    """``records`` with ``layout`` (fingerprint of the column ``record``) and
    ``turns``. A record whose layout is not declared, or that is null or no JSON
    object, has null turns; null texts and roles are empty."""
    known = [(F.expr(turns), fingerprint(F.array(*map(F.lit, paths)))) for paths, turns in LAYOUTS.items()]
    records = records.withColumn("layout", fingerprint(field_paths(F.col("record"))))
    turns = F.coalesce(*[F.when(F.col("layout") == print_, F.filter(t.cast(TURNS), lambda x: x.isNotNull())) for t, print_ in known])
    return records.withColumn("turns", turns)


def escape(text: Column) -> Column:
    r"""No ``<|`` is left: each gets a backslash in between, and so does each that has some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def formatted(turned: DataFrame, learn: str = "assistant") -> DataFrame:
    """``turned`` with ``formatted``, the marked-up conversation, and ``loss``,
    the character spans (start from 0, length) of the texts of role ``learn``.

    Roles are percent-encoded, so that any role fits on its line. Null turns
    give null; no turns give an empty text."""
    head = lambda t: F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n"))
    foot = f"{END}\n"
    parts = F.transform("turns", lambda t: F.struct(head(t).alias("head"), escape(t["text"]).alias("body"), (t["role"] == learn).alias("learn")))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["head"])
        span = F.struct(start.alias("start"), F.length(part["body"]).alias("length"))
        return F.struct((start + F.length(part["body"]) + len(foot)).alias("at"),
                        F.when(part["learn"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start int, length int>>").alias("spans"))
    turned = turned.withColumn("parts", parts)
    return turned.withColumns({
        "formatted": F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(foot))), ""),
        "loss": F.aggregate("parts", begin, add, lambda s: s["spans"])}).drop("parts")


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, as they were."""
    turn = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"
    return F.arrays_zip(F.transform(F.regexp_extract_all(text, F.lit(turn), F.lit(1)), F.url_decode).alias("role"),
                        F.transform(F.regexp_extract_all(text, F.lit(turn), F.lit(2)), unescape).alias("text"))


def records_of(messages: DataFrame) -> DataFrame:
    """One JSON record per conversation from rows of conv_id, turn, role, text.

    Turns are sorted by turn (null first); rows that share one are sorted by
    role and text, and all are kept."""
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    turns = F.transform(F.array_sort(F.collect_list(said)), lambda t: F.struct(t["role"], t["content"]))
    return messages.groupBy("conv_id").agg(F.to_json(F.struct(turns.alias("messages"))).alias("record"))
