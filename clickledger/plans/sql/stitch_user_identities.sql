WITH RECURSIVE links AS (
    SELECT DISTINCT uid, conversion_id FROM ad_events WHERE uid IS NOT NULL AND conversion_id <> -1
), reached(uid, via) AS (
    SELECT uid, uid FROM links
    UNION
    SELECT other.uid, via FROM reached JOIN links USING (uid) JOIN links AS other USING (conversion_id)
    WHERE via < other.uid
), members AS (
    SELECT uid, min(via) AS person_uid FROM reached GROUP BY uid
)
SELECT uid, person_uid, person_uids, person_conversions
FROM members
JOIN (SELECT person_uid, count(DISTINCT uid) AS person_uids, count(DISTINCT conversion_id) AS person_conversions
      FROM members JOIN links USING (uid) GROUP BY person_uid) USING (person_uid)
