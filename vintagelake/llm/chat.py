"""Chat formatting by prefix-target expansion: one training example for every assistant turn.

A turn is written ``<s>role<sep>text</s>``. Where a role or text holds a control string, a backslash goes in
after its opening bracket, and one more if it already has some there. That changes nothing else and can be
undone, so no text can forge a turn. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelake.llm.dataflow import get_shuffle_partitions
from vintagelake.llm.documents import null_to_empty
from vintagelake.operators.combine import union_all

BEGIN, SEPARATOR, END = "<s>", "<sep>", "</s>"
TRAINED_ROLE = "assistant"
EXAMPLES_PER_BLOCK = 16

# The template's markers, and the instruction markers that common chat tokenizers also take as control tokens.
_CONTROL_TOKEN_START = r"(<(?=\\*+(?:/?s|sep)>)|\[(?=\\*+/?INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL_TOKEN_START, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL_TOKEN_START + r"\\", "$1")


def expand_conversations(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Turn rows of ``conv_id, turn, role, text`` into examples that each end with one assistant turn.

    Returns ``conv_id``, ``n_turns`` (in this example), the formatted ``text``, the loss mask as the code points
    from ``loss_start`` up to ``loss_end``, which are the last reply's text, and whether the example is the
    ``complete`` conversation. With ``keep_unanswered``, a conversation that does not end with a reply gets a
    complete example too, with an empty mask.

    Turns are ordered by ``turn``, nulls first, then role and text; repeated rows are repeated turns. A null
    role or text is empty, and rows with a null ``conv_id`` form one conversation. Nothing is truncated. Since
    the last example holds its whole conversation, that must fit in one string. Other columns are ignored,
    and no rows give no examples.
    """
    return union_all(
        map(
            _build_examples,
            _split_by_length(_group_conversations(turns, keep_unanswered)),
        )
    )


def expand_and_audit(turns: DataFrame) -> DataFrame:
    """:func:`audit_examples` of all that :func:`expand_conversations` makes with ``keep_unanswered``.

    The examples of a short conversation are audited in the task that made them, so its text is shuffled only once.
    """
    parts = _split_by_length(_group_conversations(turns, keep_unanswered=True))
    return union_all(audit_examples(_build_examples(part)) for part in parts)


def _group_conversations(turns: DataFrame, keep_unanswered: bool) -> DataFrame:
    """One row per conversation: its ``length``, its ``written`` turns and the ``targets`` at which an example ends."""
    turn = F.struct(
        "turn", null_to_empty("role").alias("role"), null_to_empty().alias("text")
    )
    ordered = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def written(one: Column) -> Column:
        return F.concat(
            F.lit(BEGIN),
            escape(one.role),
            F.lit(SEPARATOR),
            escape(one.text),
            F.lit(END),
        )

    def target(one: Column, index: Column) -> Column:
        trained = one.role == TRAINED_ROLE
        complete = index + 1 == F.size("turns")
        example = F.struct(
            (index + 1).alias("n_turns"),
            trained.alias("trained"),
            complete.alias("complete"),
        )
        return F.when(trained | (complete & F.lit(keep_unanswered)), example)

    return ordered.select(
        "conv_id",
        F.size("turns").alias("length"),
        F.transform("turns", written).alias("written"),
        F.array_compact(F.transform("turns", target)).alias("targets"),
    )


def _build_examples(conversations: DataFrame) -> DataFrame:
    examples = conversations.select("conv_id", "written", F.inline("targets"))
    reply_chars = F.length(F.element_at("written", F.col("n_turns"))) - len(
        BEGIN + TRAINED_ROLE + SEPARATOR + END
    )
    formatted = examples.withColumns(
        {
            "text": F.array_join(F.slice("written", 1, F.col("n_turns")), ""),
            "masked": F.when(F.col("trained"), reply_chars).otherwise(0),
        }
    ).withColumn("loss_end", F.length("text") - len(END))
    loss_start = (F.col("loss_end") - F.col("masked")).alias("loss_start")
    return formatted.select(
        "conv_id", "n_turns", "text", loss_start, "loss_end", "complete"
    )


def _split_by_length(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Short conversations stay in place. The examples of long ones, of quadratic size, are dealt to all tasks."""
    is_long = F.col("length") > 2 * EXAMPLES_PER_BLOCK
    firsts = F.sequence(
        F.lit(1), F.greatest(F.size("targets"), F.lit(1)), F.lit(EXAMPLES_PER_BLOCK)
    )
    blocks = conversations.filter(is_long).withColumn("first", F.explode(firsts))
    own = blocks.withColumn(
        "targets", F.slice("targets", F.col("first"), EXAMPLES_PER_BLOCK)
    )
    needed = own.withColumn(
        "written", F.slice("written", 1, F.array_max("targets.n_turns"))
    )
    dealt = needed.repartition(
        get_shuffle_partitions(conversations), "conv_id", "first"
    )
    return conversations.filter(~is_long), dealt.drop("first")


def parse_turns(text: Column) -> Column:
    """The ``role`` and ``text`` of every turn of a formatted example, as they were before formatting."""

    def read(written: Column) -> Column:
        role = F.substring_index(written, SEPARATOR, 1)
        said = F.substring_index(written, SEPARATOR, -1)
        return F.struct(
            unescape(F.substring_index(role, BEGIN, -1)).alias("role"),
            unescape(said).alias("text"),
        )

    return F.transform(F.array_remove(F.split(text, END), ""), read)


def extract_loss_text() -> Column:
    """The unescaped text under an example's loss mask."""
    return unescape(
        F.substring(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Digests by which formatted examples can be held against the conversations that they were made from.

    Per ``conv_id``: ``n_turns`` and ``turns_sha256`` (of role, line feed, text, line feed for each turn), parsed
    from its complete example; ``loss_chars`` and ``loss_sha256`` of all masked text in order; and the
    ``formatted_chars`` of its ``n_examples``.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    read = examples.withColumn(
        "turns", F.when(F.col("complete"), parse_turns(F.col("text")))
    ).select(
        "conv_id",
        F.array_size("turns").alias("n_parsed"),
        F.sha2(F.array_join(lines, ""), 256).alias("digest"),
        F.struct("n_turns", extract_loss_text().alias("text")).alias("reply"),
        F.length("text").alias("chars"),
    )
    summed = read.groupBy("conv_id").agg(
        F.max("n_parsed").cast("bigint").alias("n_turns"),
        F.max("digest").alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("reply")).text, "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    loss = [
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
    ]
    return summed.select(
        "conv_id", "n_turns", "turns_sha256", *loss, "formatted_chars", "n_examples"
    )
