import uuid
from datetime import date

from tallyfold.functions.identifiers import format_key, name_based_uuid
from tests.support import create_df


def test_distinct_inputs_produce_distinct_valid_uuids(spark):
    rows = [("1", "23"), ("12", "3"), (None, "x"), ("x", None), ("", "x"), (None, None)]
    guids = [
        guid
        for (guid,) in create_df(spark, "a string, b string", rows)
        .select(name_based_uuid("a", "b"))
        .collect()
    ]
    assert len(set(guids)) == len(rows)
    assert all(
        str(uuid.UUID(guid)) == guid and uuid.UUID(guid).version == 3 for guid in guids
    )


def test_format_key_joins_columns_with_pipe(spark):
    df = create_df(spark, "person bigint, day date", [(-7, date(2021, 3, 4))])
    assert df.select(format_key(["person", "day"])).first()[0] == "-7|2021-03-04"
