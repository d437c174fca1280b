"""Test the grouping of properties by shared ownership and the detection of duplicate persons."""

import re
from itertools import combinations

from ratebook.plans import owners
from tests.support.compare import assert_same_rows
from tests.support.plain_books import ReferenceWarehouse, group_rows_by
from tests.support.tables import read_rows


def test_ownership_groups_are_connected_components_of_current_ownerships(
    spark, data_dir
):
    reference = ReferenceWarehouse(data_dir)
    unvisited = {row["property_id"] for row in reference.properties.values()}
    edges = [
        row
        for row in read_rows(data_dir, "ownerships")
        if not row["end_date"] and row["property_id"] in unvisited
    ]
    by_property = group_rows_by(edges, "property_id")
    by_person = group_rows_by(edges, "person_id")
    expected = []
    while unvisited:
        members, persons = [unvisited.pop()], set()
        for member in members:
            new_persons = {edge["person_id"] for edge in by_property[member]} - persons
            neighbors = {
                edge["property_id"]
                for person in new_persons
                for edge in by_person[person]
            } & unvisited
            persons |= new_persons
            unvisited -= neighbors
            members += neighbors
        debt = sum(
            invoice["total"]
            for member in members
            for invoice in reference.pending(member)
        )
        group = {
            "group_id": min(members),
            "group_properties": len(members),
            "group_owners": len(persons),
        }
        expected += [
            group | {"property_id": member, "group_debt": debt} for member in members
        ]
    assert_same_rows(owners.ownership_groups(spark, data_dir), expected)


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for source_char in source:
        prev_costs, costs = costs, [costs[0] + 1]
        for index, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[index] + (source_char != target_char),
                    prev_costs[index + 1] + 1,
                    costs[index] + 1,
                )
            )
    return costs[-1]


def test_duplicate_persons_share_non_placeholder_contact_and_similar_name(
    spark, data_dir
):
    persons = [
        {
            "id": row["person_id"],
            "name": re.sub(" +", " ", row["full_name"].lower().strip(" ")),
            "email": (row["email"] or "").lower().strip(" "),
            "phone": re.sub("[^0-9]", "", row["phone1"] or ""),
        }
        for row in sorted(
            read_rows(data_dir, "persons"), key=lambda row: row["person_id"]
        )
    ]
    candidate_pairs = {}
    for contact_type in ("email", "phone"):
        for contact, candidates in group_rows_by(persons, contact_type).items():
            for left, right in combinations(
                candidates if contact and len(candidates) <= 20 else [], 2
            ):
                ids = {"person_id": left["id"], "other_person_id": right["id"]}
                defaults = {
                    "name_distance": edit_distance(left["name"], right["name"]),
                    "same_email": False,
                    "same_phone": False,
                }
                candidate_pairs.setdefault((left["id"], right["id"]), ids | defaults)[
                    f"same_{contact_type}"
                ] = True
    expected = [pair for pair in candidate_pairs.values() if pair["name_distance"] <= 3]
    assert expected
    assert_same_rows(owners.duplicate_persons(spark, data_dir), expected)
