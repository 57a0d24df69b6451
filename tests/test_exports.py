"""Loading violation export files."""

import csv
import io

import pytest
from pyspark.errors import AnalysisException

from roadlens import schemas
from roadlens.jobs import violations as jobs
from roadlens.operators.exports import NUMBER, parse_exports
from roadlens.sources import tables
from roadlens.sources.violations import read_export_files

HEADER = "violation_id,timestamp,latitude,longitude,location_name,violation_type,fine_amount"


def parse(spark, content, name="exports/a/f.csv"):
    files = spark.createDataFrame([(name, None, content)], schemas.VIOLATION_EXPORTS)
    return [tuple(r)[1:-1] for r in parse_exports(files).collect()]


def by_csv_module(path, content):
    import re

    name = path.rsplit("/", 1)[-1]
    if not name.endswith(".csv") or name[0] in "_.":
        return
    records = [r for r in csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline="")) if r]
    for record in records[1:]:
        error, values = None, dict.fromkeys(schemas.VIOLATION_COLUMNS)
        if len(record) != len(records[0]):
            error = "bad_width"
        else:
            values |= {c: v or None for c, v in zip(records[0], record) if c in values}
            numbers = ("latitude", "longitude", "fine_amount")
            if any(values[c] and not re.search(NUMBER.replace(r"\z", r"\Z"), values[c]) for c in numbers):
                error = "bad_number"
            else:
                values |= {c: float(values[c]) for c in numbers if values[c]}
        yield (path, *(None if error else v for v in values.values()), error)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_equals_the_csv_module(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    files = tables.violation_exports(spark, tables_dir).collect()
    want = [row for f in files for row in by_csv_module(f.file_path, f.content)]
    assert want
    assert sorted(map(str, map(tuple, jobs.load_violation_exports(spark, tables_dir).collect()))) == sorted(map(str, want))


def test_text_stays_as_written(spark):
    content = ('\ufefffine_amount,note,location_name,violation_id\r\n\r\n'
               ',x," A ""B"", C\r\nD ",1\r\n"-2.50",,  lone\rreturn ,"2"')
    assert parse(spark, content) == [
        ("1", None, None, None, ' A "B", C\r\nD ', None, None, None),
        ("2", None, None, None, "  lone\rreturn ", None, -2.5, None),
    ]


@pytest.mark.parametrize("record,error", [
    ("1,t,1,2,p,x", "bad_width"), ("1,t,1,2,p,x,3,", "bad_width"), ("1,t,1e3,2,p,x,3", "bad_number"),
    ("1,t,1,+2,p,x,3", "bad_number"), ("1,t,1,2,p,x, 3", "bad_number"), ("1,t,1,2.,p,x,3", "bad_number"),
    ("1,t,NaN,2,p,x", "bad_width"),
])
def test_failing_records(spark, record, error):
    assert parse(spark, f"{HEADER}\n{record}\n") == [(None,) * 7 + (error,)]


def test_files_that_hold_no_records(spark):
    assert parse(spark, "") == parse(spark, HEADER) == parse(spark, f"{HEADER}\n\n") == []
    for name in ("x/_f.csv", "x/.f.csv", "x/f.txt"):
        assert parse(spark, f"{HEADER}\n1,t,1,2,p,x,3", name) == []


def test_very_long_quoted_text(spark):
    place = 'say ""hi"", ' * 50_000
    (row,) = parse(spark, f'{HEADER}\n1,t,1,2,"{place}",x,3\n')
    assert row[4] == place.replace('""', '"') and row[6] == 3.0


def test_folder_is_read_and_must_exist(spark, tmp_path):
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "f.csv").write_text(f"{HEADER}\n1,t,1,2,p,x,3\n")
    assert parse_exports(read_export_files(spark, str(tmp_path))).count() == 1
    with pytest.raises(AnalysisException):
        read_export_files(spark, str(tmp_path / "absent"))
