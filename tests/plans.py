"""Helpers for inspecting the query plans of a job's intermediate writes."""

import io
from contextlib import redirect_stdout
from itertools import takewhile

from gustline.sources.workspace import ScratchTables


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def capture_scratch_plans(monkeypatch):
    """Return a list that accumulates the query plan of each subsequent scratch table write."""
    plans, original_table = [], ScratchTables.table

    def spy_table(scratch, df, options=None):
        plans.append(get_query_plan(df))
        return original_table(scratch, df, options)

    monkeypatch.setattr(ScratchTables, "table", spy_table)
    return plans


def find_broadcast_subplans(plans):
    """Yield the text of the subplan under each BroadcastExchange node."""
    lines = "\n".join(plans).splitlines()
    for index, line in enumerate(lines):
        if (indent := line.find("BroadcastExchange")) >= 0:
            subplan_lines = takewhile(
                lambda next_line: next_line.find("- ") > indent, lines[index + 1 :]
            )
            yield "\n".join(subplan_lines)
