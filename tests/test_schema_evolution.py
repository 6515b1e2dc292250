"""Files whose headers change keep every value, whatever the split into runs. All rows are made up."""

import os
import tempfile

import pytest

from tributary.streaming.evolution import grow_columns, scan_evolving
from tributary.streaming.lake import Lake

WIDE = [f"w{k}" for k in range(300)]
FILES = {
    "2024-01-01/a.csv": "id,name\n1,Ann\n1,Ann\n",
    "2024-01-02/b.csv": 'id,,city,name\n2,x,"Bad ""E"", Ems",Bo\n',
    "deep/er/2024-01-03/c.csv": "Name,id,file_name\nCy,3,own\n",
    "d.csv": ",".join(WIDE) + "\n" + ",".join(f"v{k}" for k in range(300)) + "\n",
}


def test_new_columns_go_before_the_next_known_one():
    assert grow_columns([], [["a", "c"], ["a", "b", None, "c", "d"], ["x"]]) == ["a", "b", "c", "d", "x"]


@pytest.mark.parametrize("runs", [[4], [1, 1, 2]])
def test_every_value_is_kept(spark, runs):
    root = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    lake, names, out = Lake(f"{root}/lake"), list(FILES), None
    for n in runs:
        for name in names[:n]:
            path = os.path.join(root, "raw", name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w") as f:
                f.write(FILES[name])
        names = names[n:]
        out = scan_evolving(spark, f"{root}/raw", "clinic", lake)
    again = scan_evolving(spark, f"{root}/raw", "clinic", lake)
    rows = [{(k, c): v for k, (c, v) in enumerate(zip(again.columns, r)) if v is not None} for r in again.collect()]
    found = sorted(sorted((c, v) for (_, c), v in r.items()) for r in rows)
    assert found == sorted(sorted(r) for r in [
        [("file_name", "a.csv"), ("id", "1"), ("name", "Ann")], [("file_name", "a.csv"), ("id", "1"), ("name", "Ann")],
        [("file_name", "b.csv"), ("id", "2"), ("city", 'Bad "E", Ems'), ("name", "Bo")],
        [("file_name", "c.csv"), ("Name", "Cy"), ("id", "3"), ("file_name", "own")],
        [("file_name", "d.csv"), *((c, f"v{c[1:]}") for c in WIDE)],
    ])
    assert out.count() == 5
