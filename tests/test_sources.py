import os

from ledgerline.sources import delimited

# File contents below are made up for the tests.


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_quoted_and_unquoted_reads(spark, tmp_out):
    _write(f"{tmp_out}/in", "a.csv", '1,"Ann, Lee",x\n2,Bo,y\n')
    cols = ["id", "name", "tag"]
    quoted = sorted(map(tuple, delimited.read_quoted_csv(spark, f"{tmp_out}/in", cols).collect()))
    assert quoted == [("1", "Ann, Lee", "x"), ("2", "Bo", "y")]
    plain = sorted(map(tuple, delimited.read_delimited(spark, f"{tmp_out}/in", cols).collect()))
    assert plain == [("1", '"Ann', ' Lee"'), ("2", "Bo", "y")]


def test_read_lines_drops_blank_and_header_lines(spark, tmp_out):
    _write(f"{tmp_out}/lines", "e.txt", "id,name\n1,A\n\nid,name\n2,B,extra\n")
    got = sorted((r.line_no, r.fields) for r in delimited.read_lines(spark, f"{tmp_out}/lines").collect())
    assert got == [(2, ["1", "A"]), (5, ["2", "B", "extra"])]


def test_csv_and_json_writers_round_trip(spark, tmp_out):
    df = spark.createDataFrame([(1, None, [90, 85])], "id int, note string, grades array<int>")
    delimited.write_csv(df, f"{tmp_out}/csv")
    back = delimited.read_csv(spark, f"{tmp_out}/csv").collect()
    assert back[0].grades == "[90, 85]" and back[0].note is None
    delimited.write_json_lines(df.drop("grades"), f"{tmp_out}/json")
    text = spark.read.text(f"{tmp_out}/json").first().value
    assert '"note":null' in text
