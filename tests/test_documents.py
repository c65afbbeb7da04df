"""Tests for JSON schema inference and typed field extraction. Documents are synthetic, some deliberately malformed."""

import json
from decimal import Decimal

from custlake import schemas
from custlake.engagement.campaigns import parse_contacts
from custlake.engagement.publishing import publish_typed
from custlake.engagement.support import ticket_columns, parse_tickets
from custlake.sources import documents
from tests.helpers import bag, parse_timestamp, table, values


def items(spark, docs, schema=schemas.SUPPORT_DOCS):
    return table(spark, schema, [(doc_id, 1, doc) for doc_id, doc in enumerate(docs)])


def test_parses_only_well_formed_json_objects(spark):
    valid = ["{}", ' \n{"a": [1]}\t']
    invalid = [
        None,
        "",
        "[]",
        "7",
        '"{}"',
        "null",
        '{"a":',
        '{"a":1} x',
        '{"a":1},{}',
        '{"a":1}]}',
        "{'a':1}",
        '{"a":NaN}',
    ]
    invalid += ["{}]", "{}]]]", "{}],[{}", "{},1]"]
    parsed_df = documents.parse_documents(items(spark, valid + invalid)).filter(
        "attributes IS NOT NULL"
    )
    assert values(parsed_df, "ticket_id") == [0, 1]


def test_duplicate_json_keys_use_last_value_regardless_of_session_config(spark):
    strict_session = spark.newSession()
    strict_session.conf.set("spark.sql.variant.allowDuplicateKeys", False)
    doc = (
        '{"channel": "post", "responses": [{"type": "unsubscribe"}], "channel": "sms"}'
    )
    for session in (spark, strict_session):
        contacts_df = parse_contacts(items(session, [doc], schemas.CAMPAIGN_DOCS))
        assert list(bag(contacts_df, "parsed", "channel", "unsubscribed")) == [
            (True, "sms", True)
        ]


def test_invalid_timestamps_parse_to_null(spark):
    invalid = ["2023-02-29T00:00:00", "2024-03-01T24:00:00", "2024-03-01T09:30:60"]
    invalid += ["2024-3-1T09:30:00", "2024-03-01T09:30:00\\n"]
    docs = [f'{{"opened_at": "{text}"}}' for text in ["2024-02-29T23:59:59", *invalid]]
    timestamps = values(parse_tickets(items(spark, docs)), "opened_at")
    assert timestamps == [
        parse_timestamp("2024-02-29T23:59:59"),
        *[None] * len(invalid),
    ]


def test_costs_are_rounded_half_up_or_null(spark):
    expected = {"1.005": "1.01", '"1.005"': "1.01", "25e-3": "0.03", "1e-9": "0.00"}
    expected |= {"9999999999.995": None, '"1e2"': None}
    docs = [f'{{"cost": {cost}}}' for cost in expected]
    contacts = (
        parse_contacts(items(spark, docs, schemas.CAMPAIGN_DOCS))
        .orderBy("contact_id")
        .collect()
    )
    assert [contact.cost for contact in contacts] == [
        cost and Decimal(cost) for cost in expected.values()
    ]


def test_unparsable_documents_are_quarantined(spark, env):
    docs_df = items(spark, ['{"topic": "x"}', '{"topic": "cu', None])
    tickets_df = publish_typed(docs_df, ticket_columns(), env, "tickets")
    assert set(bag(tickets_df, "ticket_id", "parsed")) == {
        (0, True),
        (1, False),
        (2, False),
    }
    assert set(bag(spark.table(env.quarantine.table("tickets")))) == {
        (1, 1, '{"topic": "cu'),
        (2, 1, None),
    }


def test_filters_on_typed_columns_do_not_reparse_json(spark, odd_data, capsys):
    contacts_df = parse_contacts(
        spark.read.parquet(f"{odd_data}/campaign_docs.parquet")
    )
    contacts_df.filter(
        "campaign IS NOT NULL AND NOT holdout AND sent_at IS NOT NULL"
    ).explain()
    assert capsys.readouterr().out.count("parseJson") == 1
