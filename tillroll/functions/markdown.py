"""Parsing of loosely formatted LLM markdown into styled lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import trim

# The sections requested for a narrative, in order. The first is a heading and the others are subheadings.
SECTIONS = (
    "Executive Summary",
    "Sales Highlights",
    "Consumer Behavior",
    "External Influences",
    "Strategic Recommendations",
)
SUBHEADINGS = SECTIONS[1:]
# Keywords that identify a heading, and list markers that may prefix a line's text.
HEADING_WORDS = ("Summary", "Performance Report")
_BULLET_CHAR_PATTERN = r"[·\-\p{IsWhite_Space}]"


def strip_markdown(line: Column) -> Column:
    """Remove leading ``#`` and list markers, and unwrap code and bold spans."""
    without_prefix = F.regexp_replace(line, f"^#*+{_BULLET_CHAR_PATTERN}*+", "")
    return F.regexp_replace(
        F.regexp_replace(without_prefix, "`([^`]*+)`", "$1"), r"(?s)\*\*(.*?)\*\*", "$1"
    )


def _has_heading_words(line: Column) -> Column:
    first, second = HEADING_WORDS
    return line.contains(first) | line.contains(second)


def _style_line(line: Column, plain: Column) -> Column:
    """Return the kind and display text of a trimmed line. ``plain`` is the same line with markdown stripped."""

    def build_line(kind: str, text: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), text.alias("text"))

    def build_subheading(text: Column) -> Column:
        return build_line("subheading", F.rtrim(text, F.lit(":")))

    is_section_title = line.rlike(
        f"^{_BULLET_CHAR_PATTERN}{{0,3}}(?:{'|'.join(SUBHEADINGS)})"
    )
    return (
        F.when(line == "", build_line("blank", line))
        .when(
            _has_heading_words(line),
            build_line("heading", F.btrim(line, F.lit("#·- "))),
        )
        .when(
            is_section_title,
            build_subheading(F.regexp_replace(line, f"^{_BULLET_CHAR_PATTERN}+", "")),
        )
        .when(_has_heading_words(plain), build_line("heading", trim(plain)))
        .when(plain.endswith(":") | plain.isin(*SUBHEADINGS), build_subheading(plain))
        .when(plain == "", build_line("rule", plain))
        .otherwise(build_line("bullet", plain))
    )


def _with_sections(lines: Column) -> Column:
    """Add ``in_section``: a subheading opens a section, and a blank line or a heading closes it.

    Each line is encoded as one character, and the string is split before every open and close marker. All lines in a
    segment inherit the state of its first line. This takes linear time and needs no window function, hence no shuffle.
    """
    markers = F.transform(
        lines["kind"],
        lambda kind: F.when(kind == "subheading", "o")
        .when(kind.isin("blank", "heading"), "c")
        .otherwise("."),
    )
    segments = F.regexp_extract_all(F.array_join(markers, ""), F.lit(r".\.*+"), 0)
    section_flags = F.flatten(
        F.transform(
            segments,
            lambda segment: F.array_repeat(segment.startswith("o"), F.length(segment)),
        )
    )
    return F.zip_with(
        lines, section_flags, lambda line, flag: line.withField("in_section", flag)
    )


def styled_lines(narrative: Column) -> Column:
    """Parse a narrative into an array of ``(kind, text, in_section)`` structs, one per line.

    The kinds are ``heading``, ``subheading``, ``bullet``, ``blank`` and ``rule`` (markup only, such as ``---``).
    """
    lines = F.transform(F.split(narrative, "\n"), trim)
    styled = F.zip_with(lines, F.transform(lines, strip_markdown), _style_line)
    # Wrap the lines in a one-element array so they are evaluated once, however often the next step references them.
    return F.flatten(F.transform(F.array(styled), _with_sections))


def render_plain_text(lines: Column) -> Column:
    """Render styled lines as plain text, dropping horizontal rules and prefixing list items with a bullet."""
    visible_lines = F.filter(lines, lambda line: line["kind"] != "rule")
    rendered_lines = F.transform(
        visible_lines,
        lambda line: F.concat(
            F.when(line["kind"] == "bullet", "• ").otherwise(""), line["text"]
        ),
    )
    return F.array_join(rendered_lines, "\n")


def format_table_row(*cells: Column) -> Column:
    """Format one row of a pipe-delimited table. Nulls become empty cells."""
    texts = [F.coalesce(cell.cast("string"), F.lit("")) for cell in cells]
    return F.concat(F.lit("| "), F.concat_ws(" | ", *texts), F.lit(" |"))
