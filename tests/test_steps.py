"""The three commands on CSV folders, started one after another."""

import os

import pytest

from cinerank import steps
from cinerank.sources import fs

RATINGS = ["userId,movieId,rating,timestamp", "1,10,4.5,1", "1,20,4.5,2", "2,20,5.0,3", "3,30,NaN,4", "4,40,3,5"]
MOVIES = ["movieId,title,genres", '10,"Lagoon, ""Old""\t(1990)",Drama', "20,  Padded ,", "40,,Comedy", "50,Unseen (2000),"]


@pytest.fixture
def folders(tmp_path):
    for name, lines in (("ratings", RATINGS), ("movies", MOVIES)):
        (tmp_path / name).mkdir()
        half = len(lines) // 2 + 1
        (tmp_path / name / "a.csv").write_text("\n".join(lines[:half]) + "\n")
        (tmp_path / name / "b c.csv").write_text("\n".join([lines[0], *lines[half:]]) + "\n")
    return str(tmp_path)


def run_all(root):
    steps.main(["favourite-ids", f"{root}/ratings", f"{root}/ids"])
    steps.main(["favourite-titles", f"{root}/movies", f"{root}/ids", f"{root}/titles"])
    steps.main(["liked-counts", f"{root}/titles", f"{root}/listing"])


def test_titles_pass_through_every_step(spark, folders):
    run_all(folders)
    ids = steps.read_step(spark, f"{folders}/ids", "top_movie").collect()
    assert sorted(map(tuple, ids)) == [(1, 10), (2, 20), (3, 0), (4, 40)]
    listing = steps.read_step(spark, f"{folders}/listing", "titles_by_count").collect()
    assert [tuple(r) for r in listing] == [(1, ' |   Padded  | Lagoon, "Old"\t(1990)')]
    with pytest.raises(FileExistsError):
        steps.main(["favourite-ids", f"{folders}/ratings", f"{folders}/ids"])


def test_a_step_needs_the_whole_output_of_the_one_before(spark, folders):
    with pytest.raises(steps.IncompleteStepError):
        steps.main(["favourite-titles", f"{folders}/movies", f"{folders}/ids", f"{folders}/titles"])
    run_all(folders)
    with pytest.raises(steps.IncompleteStepError):
        steps.main(["liked-counts", f"{folders}/ids", f"{folders}/other"])
    # As a copy leaves it that was stopped before its last data file.
    part = next(n for n in sorted(os.listdir(f"{folders}/titles")) if n.startswith("part-"))
    os.remove(f"{folders}/titles/{part}")
    with pytest.raises(steps.IncompleteStepError):
        steps.main(["liked-counts", f"{folders}/titles", f"{folders}/other"])
    assert not fs.exists(spark, f"{folders}/other")


@pytest.mark.parametrize("folder,line", [("ratings", "5,x12,4.0,9"), ("ratings", "5,12,good,9"), ("movies", "x7,Title,")])
def test_a_malformed_number_stops_the_step(spark, folders, folder, line):
    with open(f"{folders}/{folder}/b c.csv", "a") as out:
        out.write(line + "\n")
    with pytest.raises(Exception, match="malformed"):
        run_all(folders)
    assert not fs.exists(spark, f"{folders}/listing")
