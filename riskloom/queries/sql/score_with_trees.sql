WITH $applicant_cells,
$tree_scores
SELECT sk_id_curr, margin, score, decision FROM tree_scores WHERE dataset = 'test'
