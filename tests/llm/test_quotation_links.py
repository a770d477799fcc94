import pytest

from eventmart.llm.quotation_links import link_quotations

# Mail made up for this test: 2 and 3 answer 1, 4 answers 3 and quotes both, 5 quotes nobody.
MAIL = [(1, "Shall we meet?\n\nI can do Monday."), (2, "> Shall we  meet?\n>\n> I can do Monday.\n\nMonday is fine."),
        (3, ">I can do monday.\r\nBetter Tuesday."), (4, ">> I can do Monday.\n> Better Tuesday.\nTuesday then."),
        (5, "> never written\nHello"), (6, None), (7, "> Shall we meet?"), (8, ""), (None, "lost")]


@pytest.fixture
def mail(spark):
    return spark.createDataFrame([(*m, 0) for m in MAIL], "message_id long, text string, depth int")


def test_replies_are_linked(mail):
    found = [tuple(r) for r in link_quotations(mail).collect()]
    assert found == [
        (1, 0, 1, None, "Shall we meet?\n\nI can do Monday."), (1, 1, 2, 1, "Monday is fine."), (1, 1, 3, 1, "Better Tuesday."),
        (1, 1, 7, 1, ""), (1, 2, 4, 3, "Tuesday then."), (5, 0, 5, None, "Hello"), (6, 0, 6, None, ""), (8, 0, 8, None, "")]


def test_long_threads_and_common_passages(spark):
    chain = [(k, f"> line {k - 1}\nline {k}" if k else "line 0") for k in range(40)]
    common = [(100 + k, "Thanks!") for k in range(50)] + [(200 + k, f"> Thanks!\nreply {k}") for k in range(50)]
    found = {r.message_id: r for r in link_quotations(spark.createDataFrame(chain + common, "message_id long, text string")).collect()}
    assert [(found[k].conversation_id, found[k].depth) for k in range(40)] == [(0, k) for k in range(40)]
    assert {found[200 + k].parent_id for k in range(50)} == {100}


def test_repeated_short_messages_stay_in_their_conversation(spark):
    """Mail made up for this test: in each conversation, the same short words answer another question."""
    mail = []
    for k in range(0, 60, 10):
        ask = f"Question {k}?"
        mail += [(k, ask), (k + 1, f"> {ask}\n\nYes."), (k + 2, f">> {ask}\n\n> Yes.\n\nThanks!"),
                 (k + 3, f">>> {ask}\n\n>> Yes.\n\n> Thanks!\n\nBye."), (k + 4, f">> {ask}\n> Yes.\n\nReally?")]
    found = {r.message_id: (r.parent_id, r.conversation_id)
             for r in link_quotations(spark.createDataFrame(mail, "message_id long, text string")).collect()}
    for k in range(0, 60, 10):
        assert [found[k + n] for n in range(5)] == [(None, k), (k, k), (k + 1, k), (k + 2, k), (k + 1, k)]


def test_no_messages(mail):
    assert link_quotations(mail.limit(0)).count() == 0
