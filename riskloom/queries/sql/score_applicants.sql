WITH $applicant_cells,
$scorecard_scores
SELECT sk_id_curr, margin, score, decision FROM scorecard_scores WHERE dataset = 'test'
