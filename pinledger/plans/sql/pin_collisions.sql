-- after: assignment_decisions
SELECT named_version, pin, n_holders FROM collisions
