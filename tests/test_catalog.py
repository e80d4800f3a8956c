"""Tables created in the session's catalog."""

from feedhouse.catalog import create_table


def test_a_table_is_created_once_with_its_database(spark, tmp_path):
    where = f"file://{tmp_path}/it's here"
    assert create_table(spark.range(3), "catalog_test", "numbers", where)
    assert not create_table(spark.range(9), "catalog_test", "numbers", where)
    assert spark.table("catalog_test.numbers").count() == 3
    assert list((tmp_path / "it's here" / "numbers").glob("part-*"))
