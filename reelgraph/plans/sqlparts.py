"""Shared fragments of the reference SQL used to check the plans.

The reference SQL is plain DuckDB over the stored tables registered as views
under their own names.  It states what each answer is, in a second and
independent formulation; tests compare the Spark plans with it.
"""

#: Credits of one role between existing, labelled endpoints, one row per
#: credits row.  Format with label and rel_type.
ROLE_CREDITS = """
SELECT c.movie_node, c.person_node, p.person_id, p.name, m.imdb_id
FROM credits c
JOIN persons p ON c.person_node = p.node_id
JOIN movies m ON c.movie_node = m.node_id
WHERE c.rel_type = '{rel_type}' AND list_contains(p.labels, '{label}')
"""

ACTOR_CREDITS = ROLE_CREDITS.format(label="Actor", rel_type="ACTS_IN")
DIRECTOR_CREDITS = ROLE_CREDITS.format(label="Director", rel_type="DIRECTED")

#: The default name parameter: the non-null name with the most credits of
#: the role, ties to the smallest name.
BUSIEST_NAME = """
SELECT name FROM ({credits}) WHERE name IS NOT NULL
GROUP BY name ORDER BY count(*) DESC, name LIMIT 1
"""
