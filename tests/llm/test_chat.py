"""Tests for chat perspective rotation. All turns are synthetic test data."""

from licentia.llm.chat import ChatTemplate, rotate_perspectives
from licentia.llm.queries import chat_perspectives
from tests.llm.corpus import SCHEMAS, run_reference_sql, with_conflicting_columns
from tests.support import assert_tables_equal, create_df, get_physical_plan

TEMPLATE = ChatTemplate(opening="[", naming=" ", divider="]", closing="$", gap="|")
TURNS = [
    (1, 2, "bo", "Hi 😀"),
    (1, 0, "system", "Chat."),
    (1, 1, "al", "Hello"),
    (1, 3, "cy", "$"),
    (1, 4, "al", None),
]


def get_trainable_spans(perspective) -> list[str]:
    return [perspective.text[start:end] for start, end in perspective.mask]


def test_each_participant_is_the_assistant_once(spark):
    turns_df = with_conflicting_columns(
        create_df(spark, SCHEMAS["conversations"], *TURNS)
    )
    perspectives = {
        row.participant: row
        for row in rotate_perspectives(turns_df, template=TEMPLATE).collect()
    }
    assert {name: row.text for name, row in perspectives.items()} == {
        "al": "[system]Chat.$|[assistant]Hello$|[user bo]Hi 😀$|[user cy]$$|[assistant]$|",
        "bo": "[system]Chat.$|[user al]Hello$|[assistant]Hi 😀$|[user cy]$$|[user al]$|",
        "cy": "[system]Chat.$|[user al]Hello$|[user bo]Hi 😀$|[assistant]$$|[user al]$|",
    }
    assert [get_trainable_spans(perspectives[name]) for name in ("al", "bo", "cy")] == [
        ["Hello$", "$"],
        ["Hi 😀$"],
        ["$$"],
    ]


def test_parts_concatenate_to_full_conversation(spark):
    rows = [
        *TURNS,
        *((None, 7, "al", "same") for _ in range(9)),
        (None, None, "bo", "last"),
        (2, 0, "al", "short"),
    ]
    turns_df = create_df(spark, SCHEMAS["conversations"], *rows).repartition(3)
    parts = rotate_perspectives(turns_df, turns_per_part=2).orderBy("part").collect()
    assert max(part.n_turns for part in parts) == 2
    for unsplit in rotate_perspectives(turns_df).collect():
        matching_parts = [
            part
            for part in parts
            if (part.conv_id, part.participant)
            == (unsplit.conv_id, unsplit.participant)
        ]
        assert [part.part for part in matching_parts] == list(
            range(len(matching_parts))
        )
        assert "".join(part.text for part in matching_parts) == unsplit.text
        assert [
            text for part in matching_parts for text in get_trainable_spans(part)
        ] == get_trainable_spans(unsplit)


def test_query_matches_reference_sql_without_python_udfs(spark, corpus_dir):
    perspectives_df = chat_perspectives(spark, corpus_dir)
    assert "Python" not in get_physical_plan(perspectives_df)
    expected = run_reference_sql(corpus_dir, "chat_perspectives")
    assert_tables_equal(
        perspectives_df, expected.cast(perspectives_df.limit(0).toArrow().schema)
    )
