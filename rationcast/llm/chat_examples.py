"""Chat formatting by prefix-target expansion: one training example per assistant turn. Runs entirely in the JVM."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Long conversations are split into slices of this many examples to spread the work across tasks.
EXAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `turn_start`, role, `header_end`, text, `turn_end`.

    These markers and the `reserved` special tokens of other common templates are always escaped in roles and text:
    a backslash is inserted after their first character, and existing backslashes are doubled. `unescape` reverses both.
    """

    turn_start: str = "<|turn|>"
    header_end: str = "<|says|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        markers = (self.turn_start, self.header_end, self.turn_end)
        if any(len(token) < 2 or "\\" in token for token in markers + self.reserved):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        if any(
            marker.startswith(other[i:])
            for marker in markers
            for other in markers
            for i in range(1, len(other))
        ):
            raise ValueError(
                "No marker may begin as a marker ends, or the end of a text could complete it"
            )

    def escape(self, text: Column) -> Column:
        """Escape all special tokens and backslashes in the text."""
        special_tokens = (
            self.turn_start,
            self.header_end,
            self.turn_end,
            *self.reserved,
        )
        first_chars = re.escape(
            "".join(sorted({"\\", *(token[0] for token in special_tokens)}))
        )
        token_pattern = "|".join(map(re.escape, ("\\", *special_tokens)))
        return F.regexp_replace(
            text, f"(?s)(?=[{first_chars}])(?={token_pattern}).", r"$0\\"
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        """Reverse `escape` to restore the original text."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        """Render the role header that precedes a turn's text."""
        return F.concat(
            F.lit(self.turn_start), self.escape(role), F.lit(self.header_end)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (`role`, `text`) structs."""

        def parse_turn(turn: Column) -> Column:
            header = F.substring_index(turn, self.header_end, 1)
            role = F.substr(header, F.lit(len(self.turn_start) + 1))
            text = F.substring_index(turn, self.header_end, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )


def _render_conversations(
    turns_df: DataFrame, template: ChatTemplate, target_role: str
) -> DataFrame:
    """Return each conversation's full formatted `text` and the end boundaries of its examples (`cuts`)."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    rendered_df = turns_df.select("conv_id", "turn", role, text).select(
        "conv_id",
        F.row_number().over(turn_window).cast("long").alias("n_turns"),
        F.lead("role").over(turn_window).isNull().alias("is_last"),
        (F.col("role") == target_role).alias("is_trainable"),
        template.header(F.col("role")).alias("header"),
        template.escape(F.col("text")).alias("body"),
    )

    cumulative_window = (
        Window.partitionBy("conv_id")
        .orderBy("n_turns")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = F.sum(
        F.length("header") + F.length("body") + len(template.turn_end)
    ).over(cumulative_window)
    turn = F.struct(
        "n_turns", F.concat("header", "body", F.lit(template.turn_end)).alias("text")
    )
    boundary = F.struct(
        "n_turns",
        "end",
        F.length("body").cast("long").alias("reply_chars"),
        "is_trainable",
        "is_last",
    )
    return (
        rendered_df.withColumn("end", end_offset)
        .groupBy("conv_id")
        .agg(
            F.array_join(F.sort_array(F.collect_list(turn))["text"], "").alias("text"),
            F.sort_array(
                F.collect_list(
                    F.when(F.col("is_trainable") | F.col("is_last"), boundary)
                )
            ).alias("cuts"),
        )
    )


def build_chat_examples(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    train_turn_end: bool = False,
) -> DataFrame:
    """Build one example per reply in `turns_df` (`conv_id`, `turn`, `role`, `text`), with all prior turns as context.

    Returns `conv_id`, `n_turns` (in the example), `text`, `is_trainable`, `is_last` and the loss mask as
    `loss_start` (0-based) and `loss_length`, in code points. The mask covers only the example's last reply, plus
    its end marker if `train_turn_end` is set. A conversation that does not end in a reply gets an extra example,
    with an empty mask and `is_trainable` false, so that no turn is lost.

    Turns are ordered by `turn` (nulls last), then by role and text. A null role or text becomes an empty string,
    duplicate rows are kept as separate turns, and rows with a null `conv_id` form one conversation. Other columns are
    ignored, and empty input produces empty output. Each conversation must fit in a single row because its last
    example contains every turn.
    """
    conversations_df = _render_conversations(turns_df, template, target_role)
    slice_starts = F.sequence(F.lit(1), F.size("cuts"), F.lit(EXAMPLES_PER_SLICE))
    slices = F.transform(
        slice_starts, lambda start: F.slice("cuts", start, EXAMPLES_PER_SLICE)
    )
    sliced_df = conversations_df.select(
        "conv_id", "text", F.posexplode(slices).alias("slice", "cuts")
    )
    examples_df = sliced_df.repartition("conv_id", "slice").select(
        "conv_id", "text", F.inline("cuts")
    )

    loss_length = F.col("reply_chars") + (
        len(template.turn_end) if train_turn_end else 0
    )
    return examples_df.select(
        "conv_id",
        "n_turns",
        F.left("text", F.col("end").cast("int")).alias("text"),
        (F.col("end") - len(template.turn_end) - F.col("reply_chars")).alias(
            "loss_start"
        ),
        F.when(F.col("is_trainable"), loss_length).otherwise(0).alias("loss_length"),
        "is_trainable",
        "is_last",
    )


def reconstruct_conversations(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct each conversation as a trainer would see it, using only the example text and loss masks.

    Returns `conv_id`, `turns` (parsed from the last example), `trained_text` (all loss spans, unescaped and
    concatenated in order), `formatted_chars` (total length of all examples) and `n_examples` (trainable examples).
    """
    target_text = F.substr(
        "text", (F.col("loss_start") + 1).cast("int"), F.col("loss_length").cast("int")
    )
    replies = F.sort_array(
        F.collect_list(
            F.struct("n_turns", template.unescape(target_text).alias("reply"))
        )
    )
    return examples_df.groupBy("conv_id").agg(
        F.flatten(
            F.collect_list(F.when(F.col("is_last"), template.parse(F.col("text"))))
        ).alias("turns"),
        F.array_join(replies["reply"], "").alias("trained_text"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count_if("is_trainable").alias("n_examples"),
    )
