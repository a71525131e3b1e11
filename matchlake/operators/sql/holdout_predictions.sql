-- needs: fact_matches
-- Holdout predictions of the shipped model with their match context.
SELECT p.match_id, f.match_date, f.team_home, f.team_away, f.venue, p.predicted_probability, p.actual_outcome
FROM match_predictions p LEFT JOIN fact_matches f ON f.match_id = p.match_id
WHERE p.split = 'holdout' AND p.model = 'boosted_trees'
