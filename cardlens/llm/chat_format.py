"""Chat conversations as marked-up training text with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How each role's turns are marked, and which roles may follow in each state of the conversation.
#: "loss" marks the turns that the model learns to write; "*" stands for any other role.
TEMPLATE = {
    "marks": {
        "system": {"open": "[SYS]", "close": "[/SYS]", "loss": False},
        "user": {"open": "[INST]", "close": "[/INST]", "loss": False},
        "assistant": {"open": "<s>", "close": "</s>", "loss": True},
        "*": {"open": "[TURN]", "close": "[/TURN]", "loss": False},
    },
    "follows": {
        "start": ["system", "user"],
        "system": ["user"],
        "user": ["assistant"],
        "assistant": ["user"],
    },
}


def _quoted(strings: list[str]) -> str:
    return "|".join("\\Q" + s + "\\E" for s in strings)


class ChatTemplate:
    """Column expressions that write and read the marks of a template.

    Marks start with ``[`` or ``<`` and have neither of them further on.  A
    mark inside a text gets a backslash after its first character, and so
    does anything that already looks like such an escaped mark, which makes
    escaping reversible.
    """

    def __init__(self, template: dict = TEMPLATE):
        self.marks, self.follows = template["marks"], template["follows"]
        strings = [m[side] for m in self.marks.values() for side in ("open", "close")]
        if any(s[0] not in "[<" or set(s[1:]) & set("[<\\") for s in strings):
            raise ValueError("a mark starts with [ or < and has no [, < or backslash further on")
        tails = _quoted(sorted({s[1:] for s in strings}, key=len, reverse=True))
        first = r"(\[(?=\\*(?:%s))|<(?=\\*(?:%s)))" % (_quoted([s[1:] for s in strings if s[0] == "["]),
                                                       _quoted([s[1:] for s in strings if s[0] == "<"]))
        self._plain, self._escaped = first + r"(\\*)(" + tails + ")", first + r"\\(\\*)(" + tails + ")"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._plain, r"$1\\$2$3")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._escaped, "$1$2$3")

    def _of_role(self, role: Column, part: str) -> Column:
        known = F.create_map(*[x for name, m in self.marks.items() for x in (F.lit(name), F.lit(m[part]))])
        return F.coalesce(known[F.when(role != "*", role)], F.lit(self.marks["*"][part]))

    def segments(self, turns: Column) -> Column:
        """The text segments of an array of turns (``role``, ``text``), each with its loss flag.

        A role without marks of its own is written, with a line break, before its text.
        """
        own = [r for r in self.marks if r != "*"]

        def of_turn(t: Column) -> Column:
            other = F.when(F.coalesce(t["role"].isin(own), F.lit(False)), F.lit("")).otherwise(
                F.concat(F.coalesce(F.concat(F.lit("="), self.escape(t["role"])), F.lit("")), F.lit("\n")))
            mark = lambda part: F.struct(F.concat(self._of_role(t["role"], part), other if part == "open" else F.lit("")).alias("text"),
                                         F.lit(False).alias("loss"))
            body = F.struct(self.escape(F.coalesce(t["text"], F.lit(""))).alias("text"), self._of_role(t["role"], "loss").alias("loss"))
            return F.array(mark("open"), body, mark("close"))

        return F.flatten(F.transform(turns, of_turn))

    def valid_turns(self, turns: Column) -> Column:
        """How many turns from the first on come in an allowed order: a state machine whose state is the last role."""
        allowed = F.array(*[F.lit(f"{state}>{role}") for state, roles in self.follows.items() for role in roles])
        start = F.struct(F.lit("start").alias("state"), F.lit(0).alias("n"))

        def step(at: Column, turn: Column) -> Column:
            moves = F.coalesce(F.array_contains(allowed, F.concat(at["state"], F.lit(">"), turn["role"])), F.lit(False))
            return F.struct(F.when(moves, turn["role"]).otherwise(F.lit("stopped")).alias("state"),
                            (at["n"] + moves.cast("int")).alias("n"))

        return F.aggregate(turns, start, step)["n"]

    def parse(self, formatted: Column) -> Column:
        """The turns (``role``, ``text``) that a formatted conversation was made of."""
        either = "|".join(f"{_quoted([m['open']])}(?s:.*?){_quoted([m['close']])}" for m in self.marks.values())

        def turn(part: Column) -> Column:
            def inner(m: dict) -> Column:
                return F.substring(part, F.lit(len(m["open"]) + 1), F.char_length(part) - len(m["open"]) - len(m["close"]))
            found = None
            for role, m in self.marks.items():
                if role != "*":
                    made = F.struct(F.lit(role).alias("role"), self.unescape(inner(m)).alias("text"))
                    found = (F if found is None else found).when(part.startswith(m["open"]), made)
            other = inner(self.marks["*"])
            head = F.regexp_extract(other, r"^(?s:=(.*?))?\n", 1)
            named = F.struct(F.when(other.startswith("="), self.unescape(head)).alias("role"),
                             self.unescape(F.regexp_replace(other, r"^(?s:=.*?)?\n", "")).alias("text"))
            return found.otherwise(named)

        return F.transform(F.regexp_extract_all(formatted, F.lit(f"({either})"), F.lit(1)), turn)


def format_conversations(conversations: DataFrame, template: dict = TEMPLATE) -> DataFrame:
    """One row for each conversation, formatted by a declarative template.

    ``conversations`` has a row for each turn: ``conv_id``, ``turn``,
    ``role``, ``text``.  Returns ``conv_id``, ``segments`` (pieces of text in
    order, each with its ``loss`` flag), ``formatted`` (all of them as one
    string), ``n_valid`` (turns up to the first that the template's state
    machine doesn't allow) and ``is_valid`` (all are allowed).
    Conversations in a wrong order are formatted too.

    Turns are sorted by ``turn``, then role and text; null sorts first.
    Repeated rows are turns of their own.  A null text is empty, and a null
    or unknown role has marks for other roles.  Nothing tells which rows
    without conv_id belong together, so each is a conversation of its own.
    A conversation is put together in one task, as its text is one value.
    """
    chat = ChatTemplate(template)
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    turns = (conversations.select(F.col("conv_id"), alone.alias("alone"), F.struct("turn", "role", "text").alias("t"))
             .groupBy("conv_id", "alone").agg(F.array_sort(F.collect_list("t")).alias("turns")))
    return (turns.select("conv_id", F.size("turns").alias("n"), chat.valid_turns(F.col("turns")).alias("n_valid"),
                         chat.segments(F.col("turns")).alias("segments"))
            .select("conv_id", "segments", F.array_join(F.col("segments.text"), "").alias("formatted"), "n_valid",
                    (F.col("n") == F.col("n_valid")).alias("is_valid")))


def conversation_digests(formatted: DataFrame, template: dict = TEMPLATE) -> DataFrame:
    """Read formatted conversations back and sum each up: its turns, and the text that the model learns to write."""
    chat = ChatTemplate(template)
    lines = lambda t: F.concat(F.coalesce(t["role"], F.lit("")), F.lit("\n"), t["text"], F.lit("\n"))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat.unescape(s["text"])), "")
    return (formatted.select("conv_id", "formatted", "is_valid", chat.parse(F.col("formatted")).alias("turns"), learned.alias("learned"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lines), ""), 256).alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars"), "is_valid"))
