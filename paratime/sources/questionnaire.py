"""Questionnaire documents as node tables.

A document is a JSON tree: every object may hold a ``Children`` array, and
nodes carry ``$type``, ``Title`` and ``VariableName``. Top-level groups are the
sections. Documents are rows, so flattening is a ``mapInPandas`` over them:
each task walks the trees of its own documents (a questionnaire is bounded
in size; the number of documents may grow freely).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paratime.operators.joins import broadcast_if_small
from paratime.session import stored

DOC_KEYS = ["questionnaire_id", "questionnaire_version"]
NODE_COLUMNS = DOC_KEYS + ["path", "depth", "type", "title", "variable", "section"]
NODE_SCHEMA = (
    "questionnaire_id string, questionnaire_version int, path array<int>, depth int, "
    "type string, title string, variable string, section string"
)


def node_flattener():
    """The per-task tree walk, built as a closure.

    Everything it uses is defined inside, so Spark ships it to Python
    workers by value: workers need only ``json`` and ``pandas``.
    """

    def text(value):
        if value is None or isinstance(value, str):
            return value
        import json

        return json.dumps(value, ensure_ascii=False)

    def document_nodes(document):
        """Yield ``(path, depth, type, title, variable, section)`` for one document."""
        import json

        stack = [(json.loads(document), [], None)]
        while stack:
            node, path, section = stack.pop()
            if not isinstance(node, dict):
                continue
            yield (
                path,
                len(path),
                text(node.get("$type")),
                text(node.get("Title")),
                text(node.get("VariableName")),
                section,
            )
            children = node.get("Children")
            if isinstance(children, list):
                for pos in range(len(children) - 1, -1, -1):
                    child = children[pos]
                    if not path:
                        child_section = text(child.get("Title")) if isinstance(child, dict) else None
                    else:
                        child_section = section
                    stack.append((child, path + [pos], child_section))

    def flatten(batches):
        import pandas as pd

        for pdf in batches:
            rows = []
            for qid, version, doc in zip(
                pdf["questionnaire_id"], pdf["questionnaire_version"], pdf["document"]
            ):
                if doc is None:
                    continue
                version = None if pd.isna(version) else int(version)
                for node in document_nodes(doc):
                    rows.append((qid, version, *node))
            yield pd.DataFrame(
                rows,
                columns=[
                    "questionnaire_id", "questionnaire_version", "path", "depth",
                    "type", "title", "variable", "section",
                ],
            )

    return flatten


def questionnaire_nodes(questionnaires: DataFrame) -> DataFrame:
    """One row per node of every document: root plus everything under ``Children``.

    ``path`` lists zero-based child positions from the root, ``depth`` is its
    length and ``section`` is the title of the depth-1 ancestor (null at the root).
    Copies of a (questionnaire_id, version) document are read once.
    """
    docs = questionnaires.dropDuplicates(DOC_KEYS).select(*DOC_KEYS, "document")
    return docs.mapInPandas(node_flattener(), NODE_SCHEMA)


def section_map_from_nodes(nodes: DataFrame) -> DataFrame:
    """Distinct (questionnaire_version, variable, section) of question nodes."""
    return (
        nodes.where(
            F.col("type").endswith("Question")
            & F.col("variable").isNotNull()
            & (F.col("variable") != "")
        )
        .select("questionnaire_version", "variable", "section")
        .distinct()
    )


def section_map(questionnaires: DataFrame) -> DataFrame:
    """Section of each question variable, per questionnaire version."""
    return section_map_from_nodes(questionnaire_nodes(questionnaires))


def section_titles(nodes: DataFrame) -> DataFrame:
    """Distinct (questionnaire_version, title) of the top-level groups."""
    return (
        nodes.where(F.col("depth") == 1)
        .select("questionnaire_version", F.col("title"))
        .where(F.col("title").isNotNull())
        .distinct()
    )


def lookup_map(section_map_df: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """One section per (version, variable), ready to join to events.

    A variable listed under two sections of one version takes the smallest
    title, so the join never doubles events. The map grows with questionnaire
    size, not with the event log; it is broadcast after a row-count check.
    """
    one = section_map_df.groupBy("questionnaire_version", "variable").agg(
        F.min("section").alias("section")
    )
    # Stored once: the size check and the join then read the same rows.
    one = stored(one, "section-map")
    return broadcast_if_small(one, max_broadcast_rows)
