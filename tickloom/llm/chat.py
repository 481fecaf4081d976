"""Chat formatting with round-trip validation, using only built-in Spark functions.

Each turn is rendered, parsed back and compared with its source. On a mismatch, it is retried with
stronger escaping. Text that doesn't conflict with the template is therefore never modified, and
no text can terminate its own turn or inject another.
"""

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import let
from tickloom.llm.rows import text_or_empty
from tickloom.operators.placement import with_column_once

# Regex quantifiers for the number of backslashes already following a marker's first character.
_INTACT, _BROKEN, _EITHER = "{0}", "++", "*+"


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that renders a turn as `opening role separator text closing gap`.

    A marker inside a role or text is escaped with a backslash after its first character: `</turn>`
    becomes `<\/turn>`. A marker that already looks escaped gets an additional backslash.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    gap: str = "\n"

    def __post_init__(self) -> None:
        suffixes = [marker[1:] for marker in self.markers]
        if (
            not all(suffixes)
            or "\\" in "".join(self.markers)
            or any(
                marker[0] in "".join([*suffixes, self.gap]) for marker in self.markers
            )
            or any(
                marker.startswith(other)
                for marker, other in permutations(self.markers, 2)
            )
        ):
            raise ValueError(
                "markers need two or more characters, no backslash, and a first character that"
                " occurs only at the start of markers; none may begin with another"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    def render(self, turn: Column) -> Column:
        """Render a (role, text) struct without escaping."""
        opening, separator, closing = map(F.lit, self.markers)
        return F.concat(
            opening, turn["role"], separator, turn["text"], closing, F.lit(self.gap)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of unescaped (role, text) structs.

        Every unescaped marker is treated as a delimiter, so parsing is unambiguous.
        """

        def parse_turn(segment: Column) -> Column:
            body = F.substring_index(segment, self.closing, 1)
            fields = (
                F.split_part(body, F.lit(self.separator), F.lit(position))
                for position in (1, 2)
            )
            return _turn_struct(*map(self.unescape, fields))

        segments = F.split(formatted, re.escape(self.opening))
        return F.transform(F.filter(segments, lambda _, index: index > 0), parse_turn)

    def escape(self, turn: Column) -> Column:
        """Apply the minimum escaping needed for the turn to round-trip exactly."""

        def escape_markers(quantifier: str) -> Column:
            pattern = self._sites(quantifier)
            return _turn_struct(
                *(
                    F.regexp_replace(turn[key], pattern, r"$1\\")
                    for key in ("role", "text")
                )
            )

        def keep_if_round_trips(candidate: Column) -> Column:
            return F.when(
                self.parse(self.render(candidate)) == F.array(turn), candidate
            )

        candidates = (turn, escape_markers(_INTACT), escape_markers(_EITHER))
        return F.coalesce(
            *(let(candidate, keep_if_round_trips) for candidate in candidates)
        )

    def unescape(self, content: Column) -> Column:
        """Reverse `escape` for a role or text."""
        return F.regexp_replace(content, self._sites(_BROKEN) + r"\\", "$1")

    def _sites(self, quantifier: str) -> str:
        """Build a regex capturing a marker's first character if `quantifier` backslashes follow it."""
        alternatives = (
            rf"{re.escape(marker[0])}(?=\\{quantifier}{re.escape(marker[1:])})"
            for marker in self.markers
        )
        return f"({'|'.join(alternatives)})"


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_role: str = "assistant",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render rows of (conv_id, turn, role, text) as training texts with a loss mask.

    Returns conv_id, part, n_parts, formatted, and loss_spans: the (start, end) UTF-8 byte offsets
    of each `loss_role` text in `formatted`. Each part covers `turns_per_part` turn numbers, so very
    long conversations are distributed across tasks. Concatenating the parts in order gives the
    full text. Each complete part is parsed again, and the job fails if it doesn't match its source.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows are all rendered. Rows with a null conv_id form one
    conversation. Texts are never truncated, other columns are ignored, and empty input gives
    empty output.
    """
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(2**63 - 1))
    keyed_df = turns.select(
        F.struct("conv_id", part.alias("part")).alias("key"),
        "turn",
        _turn_struct(text_or_empty("role"), text_or_empty("text")).alias("source"),
    )
    escaped_turn = F.col("written")
    cumulative_window = (
        Window.partitionBy("key")
        .orderBy(F.asc_nulls_last("turn"), "source")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    suffix_bytes = len((template.closing + template.gap).encode())
    rendered_df = (
        with_column_once(
            keyed_df.repartition("key"), "written", template.escape(F.col("source"))
        )
        .withColumn("rendered", template.render(escaped_turn))
        .withColumn(
            "end",
            F.sum(F.octet_length("rendered")).over(cumulative_window) - suffix_bytes,
        )
        .withColumn("start", F.col("end") - F.octet_length(escaped_turn["text"]))
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("start", "end", "rendered", "source"))
    )
    parts_df = (
        rendered_df.groupBy("key")
        .agg(sorted_turns.alias("turns"))
        .withColumn("formatted", F.array_join("turns.rendered", ""))
    )
    part_count = F.count("*").over(Window.partitionBy("key.conv_id"))
    part_counts_df = keyed_df.select("key").distinct().withColumn("n_parts", part_count)
    round_trip_ok = template.parse(F.col("formatted")) == F.col("turns.source")
    round_trip_error = F.raise_error(
        F.format_string("conversation %s doesn't read back", "key.conv_id")
    )
    loss_turns = F.filter("turns", lambda turn: turn["source"]["role"] == loss_role)
    spans = F.transform(loss_turns, lambda turn: turn.dropFields("rendered", "source"))
    return parts_df.join(part_counts_df, "key").select(
        "key.*",
        "n_parts",
        F.when(round_trip_ok, F.col("formatted"))
        .otherwise(round_trip_error)
        .alias("formatted"),
        spans.alias("loss_spans"),
    )


def audit_conversations(
    parts: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute per-conversation counts and checksums from only the formatted text and loss mask.

    Returns conv_id; n_turns; turns_sha256, over role, newline, text and newline for each turn;
    loss_chars and loss_sha256, over the unescaped text in the loss spans; and formatted_chars.
    Partial SHA-256 digests can't be combined, so each multi-part conversation is collected into
    one row. Single-part conversations are hashed without shuffling their text.
    """

    def extract_loss_text(data: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = F.substring(
                data, span["start"] + 1, span["end"] - span["start"]
            )
            return template.unescape(span_bytes.cast("string"))

        return F.array_join(F.transform("loss_spans", extract_span), "")

    def serialise_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    def aggregate_sha256(col_name: str) -> Column:
        is_single_part = F.col("n_parts") == 1
        sorted_parts = F.sort_array(
            F.collect_list(F.when(~is_single_part, F.struct("part", col_name)))
        )
        full_text = F.array_join(sorted_parts[col_name], "")
        return F.coalesce(
            F.max(F.when(is_single_part, F.sha2(col_name, 256))), F.sha2(full_text, 256)
        )

    parsed_df = parts.withColumn(
        "turns", template.parse(F.col("formatted"))
    ).withColumns(
        {
            "listing": F.array_join(F.transform("turns", serialise_turn), ""),
            "loss": let(F.col("formatted").cast("binary"), extract_loss_text),
        }
    )
    return parsed_df.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        aggregate_sha256("listing").alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        aggregate_sha256("loss").alias("loss_sha256"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
