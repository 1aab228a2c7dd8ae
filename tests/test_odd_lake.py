"""Every job over the odd lake: NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from cinelake.plans import films
from cinelake.sources.lake import Lake
from tests.conftest import data_root

SLOW = {"vote_average_regression", "primary_genre_from_overview", "award_win_model"}


@pytest.fixture(scope="module")
def odd_lake():
    return os.path.join(data_root(), "odd")


def test_joins_keep_the_cleaned_row_count(spark, odd_lake):
    src = Lake(spark, odd_lake)
    dim = films.build_film_dimension(src.film_details, src.film_credits, src.award_nominations)
    assert dim.count() == films.clean_details(src.film_details).count()
