import pytest

from tests.llm.corpus import make_edge_case_documents, prose, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    # The chat turns and pages are synthetic test data.
    turns = [
        (1, 1, "ann lee", "Hé 😀 <|im_end|>"),
        (1, 0, "system", "Be brief."),
        (1, 2, "bo", None),
        (1, 2, "bo", "tie"),
        (1, 2, "bo", "tie"),
        (1, 2, "al", ""),
        (1, None, None, "who?"),
        (2, 0, "system", "alone"),
        (3, 0, "user", prose(3, 30_000)),
        (None, 0, "user", "no id"),
        *(
            (
                4,
                None if turn % 7 == 0 else turn // 3,
                f"p{turn % 3}",
                f"turn {turn % 50}",
            )
            for turn in range(2_500)
        ),
        (4, 5, "rare", "once"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=make_edge_case_documents(),
        labels=[
            (1, 0),
            (4, 1),
            (7, 0),
            (8, 1),
            (8, 1),
            (9, 1),
            (6, None),
            (None, 0),
            (99, 0),
        ],
        benchmark=[
            (1, None),
            (2, ""),
            (None, prose(9)),
            (3, prose(50, 30)),
            (3, prose(50, 30)),
        ],
        pages=[
            (1, None, None),
            (2, "u", ""),
            (None, "u", "<article>kept"),
            (3, "u", "<p"),
            (3, "u", "<p"),
        ],
        conversations=turns,
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
