-- Paths owned by team_yosi.
SELECT * FROM paths WHERE owned_by_team = 'team_yosi'
