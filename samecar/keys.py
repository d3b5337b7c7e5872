"""Key columns for each entity in the data model."""

# A constructor in one race.
TEAM_KEYS = ["race_id", "constructor_id"]
# One driver in a team.
ENTRY_KEYS = [*TEAM_KEYS, "driver_id"]
# One driver's laps in a race, regardless of team.
DRIVER_RACE_KEYS = ["race_id", "driver_id"]
LAP_KEYS = [*DRIVER_RACE_KEYS, "lap"]
# An ordered pair of teammates, from the perspective of `driver_id`.
PAIR_KEYS = ["driver_id", "rival_id"]
# Any two drivers to compare, and the number of extra hops allowed beyond the shortest path between them.
PATH_QUERY_KEYS = ["from_id", "to_id", "depth"]
# One driver in a cohort to be ranked.
COHORT_MEMBER_KEYS = ["cohort_id", "driver_id"]
