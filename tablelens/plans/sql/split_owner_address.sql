-- Owner address parts counted from the right, split at commas.
SELECT UniqueID, OwnerAddress,
       NULLIF(string_split(OwnerAddress, ',')[-3], '') AS OwnerSplitAddress,
       NULLIF(string_split(OwnerAddress, ',')[-2], '') AS OwnerSplitCity,
       NULLIF(string_split(OwnerAddress, ',')[-1], '') AS OwnerSplitState
FROM housing
