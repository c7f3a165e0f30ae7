-- Each principal's team: services through the registry, people through their first official team.
WITH official AS (SELECT uid, arg_min(team, position) AS team FROM memberships WHERE team_type = 'official' GROUP BY uid),
t AS (
  SELECT p.uid, p.realm,
         CASE WHEN p.realm = '/services' THEN coalesce(a.team_id, a.owner) ELSE o.team END AS team
  FROM principals p
  LEFT JOIN apps a ON p.realm = '/services' AND a.app = regexp_replace(p.uid, '^stups_', '')
  LEFT JOIN official o ON o.uid = p.uid)
SELECT uid, realm, team, CASE WHEN team IS NULL THEN 'TNF' END AS code FROM t
