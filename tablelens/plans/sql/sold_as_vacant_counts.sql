-- Vacancy-flag spellings grouped ignoring case and trailing spaces.
SELECT min(SoldAsVacant) AS SoldAsVacant, count(SoldAsVacant) AS n
FROM housing
GROUP BY lower(rtrim(SoldAsVacant))
ORDER BY n
