-- Vacancy flag with Y and N spelled out.
SELECT UniqueID,
       CASE WHEN lower(rtrim(SoldAsVacant)) = 'y' THEN 'Yes'
            WHEN lower(rtrim(SoldAsVacant)) = 'n' THEN 'No'
            ELSE SoldAsVacant END AS SoldAsVacant
FROM housing
