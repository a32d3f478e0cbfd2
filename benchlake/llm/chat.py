"""Reply trees as conversations for chat training.

Messages answer other messages, so a tree holds many conversations: one for each path from a root to a
leaf. Paths are found by self-joins that double their reach each time, so even a very long one takes
few rounds. The best-scored paths of each tree are formatted with a template that marks every turn;
control strings inside texts are escaped, and the way back is exact. DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benchlake.workspace import reliable_checkpoint

TURN, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
KEY = ["tree", "message"]


def escaped(text: Column) -> Column:
    r"""Put a backslash before `\`, `#` and the slash of `</turn>`, so that no mark stands in a text."""
    return F.regexp_replace(text, r"([\\#]|(?<=<)/(?=turn>))", r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _ancestors(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Links to the ancestor 1, 2, 4, ... steps up, and each message's whole depth and score.

    Messages whose parents go round in a circle have no depth and are left out.
    """
    ids = messages.select("tree", F.col("message").alias("up"), F.lit(True).alias("_known"))
    state = messages.withColumnRenamed("parent", "up").join(ids, ["tree", "up"], "left")
    state = state.select(*KEY, F.when(F.col("_known"), F.col("up")).alias("up"), F.lit(1).cast("long").alias("depth"), F.col("score").alias("total"))
    state, levels, n = reliable_checkpoint(state), [], None
    while True:
        links = state.where("up is not null").select(*KEY, "up")
        left = links.count()
        n = state.count() if n is None else n
        if not left or 2 ** len(levels) > n:
            return levels, state.where("up is null").select(*KEY, "depth", "total")
        levels.append(links)
        above = state.select("tree", F.col("message").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_depth"), F.col("total").alias("_total"))
        done = state.where("up is null")
        further = state.where("up is not null").join(above, ["tree", "up"]).select(*KEY, F.col("_up").alias("up"), (F.col("depth") + F.col("_depth")).alias("depth"), (F.col("total") + F.col("_total")).alias("total"))
        state = reliable_checkpoint(done.unionByName(further))


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The `branches` best root-to-leaf paths of each tree, one row per message on them.

    `messages` has `tree`, `message`, `parent` (null or unknown: a root), `role`, `text` and `score`
    (null: 0). Of rows that repeat a message's id the smallest counts. A path's score is the mean over
    its messages; ties go to the smaller leaf. Returns `tree`, `rank` from 1, `position` from 1, `role`
    and `text`.
    """
    one = F.min(F.struct("parent", "role", "text", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))).alias("m")
    messages = reliable_checkpoint(messages.where("tree is not null and message is not null").groupBy(*KEY).agg(one).select(*KEY, "m.*"))
    levels, whole = _ancestors(messages)
    inner = messages.select("tree", F.col("parent").alias("message")).distinct()
    ranked = Window.partitionBy("tree").orderBy((F.col("total") / F.col("depth")).desc(), "message")
    leaves = whole.join(inner, KEY, "left_anti").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= branches)
    path = leaves.select("tree", "rank", "message", F.col("depth").alias("position"))
    for k in reversed(range(len(levels))):
        # Each message stands for itself and for its ancestor 2^k steps up.
        both = F.array(F.struct("message", "position"), F.struct(F.col("up").alias("message"), (F.col("position") - 2**k).alias("position")))
        path = path.join(levels[k], KEY, "left").select("tree", "rank", F.inline(both)).where("message is not null")
        if k % 4 == 0:
            path = reliable_checkpoint(path)
    return path.join(messages, KEY).select("tree", "rank", "position", "role", "text")


def format_paths(paths: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Format each path as one text with a loss mask.

    Returns `tree`, `rank`, `formatted` and `turns`: for each turn, in order, where it starts in the
    text, and start and length of the part to learn (length 0 unless the role is `learned_role`). All
    are counted in characters from 0. A null role or text is an empty one.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(TURN), F.regexp_replace(escaped(role), ":", r"\\:"), F.lit(ROLE_END))
    turn = paths.select("tree", "rank", "position", head.alias("head"), escaped(text).alias("body"), (role == learned_role).alias("learned"))
    turn = turn.select("tree", "rank", "position", F.concat("head", "body", F.lit(TURN_END)).alias("piece"), F.length("head").alias("_head"), F.when(F.col("learned"), F.length("body")).otherwise(0).alias("learn_length"))
    before = Window.partitionBy("tree", "rank").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    turn = turn.withColumn("start", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)))
    gathered = F.sort_array(F.collect_list(F.struct("position", "piece", "start", (F.col("start") + F.col("_head")).alias("learn_start"), "learn_length")))
    whole = turn.groupBy("tree", "rank").agg(gathered.alias("t"))
    marks = F.transform("t", lambda t: F.struct(t["start"].alias("start"), t["learn_start"].alias("learn_start"), t["learn_length"].alias("learn_length")))
    return whole.select("tree", "rank", F.array_join("t.piece", "").alias("formatted"), marks.alias("turns"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of `role` and `text`, unescaped."""

    def turn(piece: Column) -> Column:
        head = F.length(F.regexp_extract(piece, r"(?s)^### (?:[^\\:]|\\.)*: ", 0))  # up to the first colon that isn't escaped
        role = F.substring(piece, F.lit(len(TURN) + 1), head - len(TURN + ROLE_END))
        return F.struct(unescaped(role).alias("role"), unescaped(F.substring(piece, head + 1, F.length(piece))).alias("text"))

    return F.transform(F.filter(F.split(formatted, TURN_END), lambda p: p != ""), turn)


def learned_text(formatted: Column, turns: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the parts."""
    pieces = F.split(formatted, TURN_END)
    parts = F.transform(F.arrays_zip(pieces.alias("piece"), turns.alias("turn")), lambda z: F.when(z["turn"]["learn_length"] > 0, F.substring(z["piece"], (z["turn"]["learn_start"] - z["turn"]["start"] + 1).cast("int"), z["turn"]["learn_length"])).otherwise(""))
    return unescaped(F.array_join(parts, ""))


def conversation_messages(conversations: DataFrame) -> DataFrame:
    """Conversations as trees without branches: every row answers the one before it by `turn`.

    Rows with equal turns stand in the order of their role and text. A tree is named by `=` and its id;
    rows without an id are one conversation, named by an empty string.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("message"))
    tree = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    return placed.select(tree.alias("tree"), "message", (F.col("message") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format whole conversations and sum up what reads back from the formatted texts.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over role, newline, text, newline of each turn),
    `loss_chars` and `loss_sha256` (over all text under the loss mask) and `formatted_chars`. Rows with a
    null `conv_id` are one conversation, whose `conv_id` is null.
    """
    conv_id = F.when(F.col("tree") != "", F.expr("substring(tree, 2)").cast(conversations.schema["conv_id"].dataType))
    texts = format_paths(best_paths(conversation_messages(conversations)))
    read = texts.select(conv_id.alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("read"), learned_text(F.col("formatted"), F.col("turns")).alias("loss"))
    plain = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(plain, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
