import random
from collections import Counter

from martspark.operators import linking
from tests.helpers import collect_sorted_rows

SCHEMA = "id bigint, contact int"


def find_connected_components(record_contacts):
    component_by_id = {record_id: record_id for record_id, _ in record_contacts}
    edges = [
        (src, dst)
        for src, src_contact in record_contacts
        for dst, dst_contact in record_contacts
        if src_contact is not None and src_contact == dst_contact
    ]
    while any(component_by_id[src] != component_by_id[dst] for src, dst in edges):
        for src, dst in edges:
            component_by_id[src] = min(component_by_id[src], component_by_id[dst])
    component_sizes = Counter(component_by_id.values())
    return sorted(
        (record_id, component_id, component_sizes[component_id])
        for record_id, component_id in component_by_id.items()
    )


def test_link_records_matches_brute_force_connected_components(frame):
    rng = random.Random(11)
    record_contacts = [
        (rng.randrange(-20, 200), rng.choice([None, 0, *range(260)]))
        for _ in range(330)
    ]
    assert collect_sorted_rows(
        linking.link_records(frame(record_contacts, SCHEMA), "id", "contact")
    ) == find_connected_components(record_contacts)


def test_long_chain_converges_quickly_and_hot_key_avoids_pairwise_edges(
    frame, monkeypatch
):
    edge_counts = []
    original_materialize = linking.materialize

    def materialize_spy(df, label):
        materialized = original_materialize(df, label)
        edge_counts.append(materialized.row_count)
        return materialized

    monkeypatch.setattr(linking, "materialize", materialize_spy)
    chain_rows = [
        (record_id, record_id + offset) for record_id in range(128) for offset in (0, 1)
    ]
    hot_key_rows = [(record_id, -1) for record_id in range(1000, 1500)]
    linked_df = linking.link_records(
        frame(chain_rows + hot_key_rows, SCHEMA), "id", "contact"
    )
    assert collect_sorted_rows(linked_df.drop("id").distinct()) == [
        (0, 128),
        (1000, 500),
    ]
    assert len(edge_counts) <= 10
    assert max(edge_counts) == 127 + 499
