"""Tests for identity resolution on synthetic customers with known ground truth."""

import random
import string
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

from tests.building import collect_column, make_line, silver
from tests.comparing import query_silver
from tillhouse.models import identity


def make_purchase(name, birth_year, city, order_date):
    age = str(order_date.year - birth_year)
    return make_line(
        customer_name=name, customer_age=age, city=city, order_date=str(order_date)
    )


def population(size):
    """Generate order lines and a ground-truth mapping from profile to person.

    Covers name typos, relocations, one-off purchases in another city and people who share a name.
    """
    lines, ground_truth = [], {}

    def add_purchases(
        person_id, name, birth_year, city, start_day, end_day, num_purchases
    ):
        ground_truth[name, birth_year, city] = person_id
        for day in range(
            start_day, end_day, (end_day - start_day) // num_purchases + 1
        ):
            lines.append(
                make_purchase(name, birth_year, city, date(2021, 1, 1) + timedelta(day))
            )

    for person_id in range(size):
        rng = random.Random(person_id)
        letters = "".join(
            rng.choices(string.ascii_lowercase, k=4 if person_id % 7 == 0 else 11)
        )
        name, birth_year = f"{letters[:2]} {letters[2:]}".title(), rng.randrange(
            1950, 2000
        )
        home_city, other_city = (f"City {n}" for n in rng.sample(range(40), 2))
        scenario = person_id % 6
        add_purchases(
            person_id,
            name,
            birth_year,
            home_city,
            0,
            700 if scenario == 0 else 1400,
            rng.randint(4, 9),
        )
        if scenario == 0:
            add_purchases(person_id, name, birth_year, other_city, 720, 1400, 6)
        elif scenario == 1:
            add_purchases(
                f"{person_id}'s namesake", name, birth_year, other_city, 100, 1300, 6
            )
        elif scenario == 2:
            add_purchases(
                f"{person_id}'s elder", name, birth_year - 25, home_city, 100, 1300, 3
            )
        elif scenario == 3:
            add_purchases(person_id, name, birth_year, other_city, 500, 501, 1)
        else:
            add_purchases(
                person_id,
                name[:-2] + name[-1],
                birth_year,
                home_city if scenario == 4 else None,
                300,
                301,
                1,
            )
    return lines, ground_truth


def resolve_customer_ids(spark, lines):
    rows = identity.resolve_customers(silver(spark, lines)).collect()
    return {
        (row.customer_name, row.birth_year, row.city): row.customer_id for row in rows
    }


def merged_pairs(person_by_profile):
    profiles_by_person = defaultdict(list)
    for profile, person_id in person_by_profile.items():
        profiles_by_person[person_id].append(profile)
    return {
        frozenset(pair)
        for profiles in profiles_by_person.values()
        for pair in combinations(profiles, 2)
    }


def test_resolution_is_accurate_and_stable_across_dataset_sizes(spark):
    results = []
    for size in (120, 3000):
        lines, ground_truth = population(size)
        results.append(resolve_customer_ids(spark, lines))
        predicted_pairs, true_pairs = merged_pairs(results[-1]), merged_pairs(
            ground_truth
        )
        precision, recall = (
            len(predicted_pairs & true_pairs) / len(pairs)
            for pairs in (predicted_pairs, true_pairs)
        )
        assert precision >= 0.99 and recall >= 0.99
    assert results[0].items() <= results[1].items()


def test_same_name_customers_at_start_of_year_are_not_merged_in_large_table(spark):
    city_by_birth_year = {2001: "Milltown", 1956: "Portside"}
    same_name_lines = [
        make_purchase("Kim Same", *person, date(2026, 1, 2))
        for person in city_by_birth_year.items()
    ]
    assert (
        len(
            set(
                resolve_customer_ids(
                    spark, same_name_lines + [make_line()] * 3000
                ).values()
            )
        )
        == 3
    )


def test_merges_typos_but_not_distinct_customers_with_same_name(spark):
    # Synthetic customers, each a list of (raw name, age in 2024, city) profiles.
    customers = [
        [
            ("Renée Example", "40", "Milltown"),
            ("RENÉE  EXAMPLE ", "40", "Portside"),
            ("Renée Example", "40", None),
            ("Renée Example", "41", "Milltown"),
            ("Renée Exmple", "40", "Milltown"),
            ("Renée Exapmle", "40", "Milltown"),
            ("Renée Exomple", None, "Milltown"),
            ("Renée Example", "999", "Faraway"),
        ],
        [("Renée Example", "67", "Hilltop"), ("Renée Example", "NaN", "Hilltop")],
        [("Renée Examples", "19", "Milltown")],
        [("Bo Li", "40", "Milltown")],
        [("Bo Lu", "40", "Milltown")],
        [("Noam Ageless", None, "Milltown"), ("noam ageless", None, "Portside")],
    ]
    placeholders = [
        ("Walk-in Customer", None, "Milltown"),
        ("Wal-in Customer", None, "Milltown"),
    ]
    profiles = [
        profile
        for group in [*customers, placeholders]
        for profile in [group[0], *group]
    ]
    lines = [
        make_line(customer_name=name, customer_age=age, city=city)
        for name, age, city in profiles
    ]

    profiles_by_id = defaultdict(set)
    preferred_names = {}
    for row in identity.resolve_customers(silver(spark, lines)).collect():
        profiles_by_id[row.customer_id].add((row.customer_name, row.city))
        preferred_names[row.customer_id] = row.preferred_name
    assert profiles_by_id.pop(None) == {(name, city) for name, _, city in placeholders}
    assert {
        (preferred_names[customer_id], frozenset(group))
        for customer_id, group in profiles_by_id.items()
    } == {
        (customer[0][0], frozenset((name, city) for name, _, city in customer))
        for customer in customers
    }


def test_mistyped_order_year_does_not_create_new_customer(spark):
    lines_df = silver(
        spark, [make_line()] * 2000 + [make_line(order_date="2042-03-05")]
    )
    assert (
        len(set(collect_column(identity.resolve_customers(lines_df), "customer_id")))
        == 1
    )


def test_identity_resolution_accounts_for_every_line(spark, medium_tables):
    rows = identity.customer_identity_resolution(spark, medium_tables).collect()
    sql = "SELECT customer_name, count(*) FROM silver GROUP BY ALL"
    line_counts = Counter()
    for row in rows:
        line_counts[row.customer_name] += row.lines
    assert line_counts == dict(query_silver(medium_tables, sql))
    assert (
        0.8 * len(line_counts)
        < len({row.customer_id for row in rows})
        < len(line_counts)
    )
