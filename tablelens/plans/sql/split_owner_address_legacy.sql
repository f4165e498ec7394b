-- Owner address parts split at commas and periods; more than four parts gives none.
WITH p AS (SELECT UniqueID, OwnerAddress, string_split_regex(OwnerAddress, '[,.]') AS parts FROM housing)
SELECT UniqueID, OwnerAddress,
       CASE WHEN len(parts) <= 4 THEN NULLIF(parts[-3], '') END AS OwnerSplitAddress,
       CASE WHEN len(parts) <= 4 THEN NULLIF(parts[-2], '') END AS OwnerSplitCity,
       CASE WHEN len(parts) <= 4 THEN NULLIF(parts[-1], '') END AS OwnerSplitState
FROM p
