-- The submission table exported as CSV and read back as text (empty fields null).
SELECT
  NULLIF(CAST(adsh AS VARCHAR), '') AS adsh,
  NULLIF(CAST(cik AS VARCHAR), '') AS cik,
  NULLIF(CAST(name AS VARCHAR), '') AS name,
  NULLIF(CAST(sic AS VARCHAR), '') AS sic,
  NULLIF(CAST(countryba AS VARCHAR), '') AS countryba,
  NULLIF(CAST(stprba AS VARCHAR), '') AS stprba,
  NULLIF(CAST(cityba AS VARCHAR), '') AS cityba,
  NULLIF(CAST(zipba AS VARCHAR), '') AS zipba,
  NULLIF(CAST(bas1 AS VARCHAR), '') AS bas1,
  NULLIF(CAST(bas2 AS VARCHAR), '') AS bas2,
  NULLIF(CAST(baph AS VARCHAR), '') AS baph,
  NULLIF(CAST(countryma AS VARCHAR), '') AS countryma,
  NULLIF(CAST(stprma AS VARCHAR), '') AS stprma,
  NULLIF(CAST(cityma AS VARCHAR), '') AS cityma,
  NULLIF(CAST(zipma AS VARCHAR), '') AS zipma,
  NULLIF(CAST(mas1 AS VARCHAR), '') AS mas1,
  NULLIF(CAST(mas2 AS VARCHAR), '') AS mas2,
  NULLIF(CAST(countryinc AS VARCHAR), '') AS countryinc,
  NULLIF(CAST(stprinc AS VARCHAR), '') AS stprinc,
  NULLIF(CAST(ein AS VARCHAR), '') AS ein,
  NULLIF(CAST(former AS VARCHAR), '') AS former,
  NULLIF(CAST(changed AS VARCHAR), '') AS changed,
  NULLIF(CAST(afs AS VARCHAR), '') AS afs,
  NULLIF(CAST(wksi AS VARCHAR), '') AS wksi,
  NULLIF(CAST(fye AS VARCHAR), '') AS fye,
  NULLIF(CAST(form AS VARCHAR), '') AS form,
  NULLIF(CAST(period AS VARCHAR), '') AS period,
  NULLIF(CAST(fy AS VARCHAR), '') AS fy,
  NULLIF(CAST(fp AS VARCHAR), '') AS fp,
  NULLIF(CAST(filed AS VARCHAR), '') AS filed,
  NULLIF(CAST(accepted AS VARCHAR), '') AS accepted,
  NULLIF(CAST(prevrpt AS VARCHAR), '') AS prevrpt,
  NULLIF(CAST(detail AS VARCHAR), '') AS detail,
  NULLIF(CAST(instance AS VARCHAR), '') AS instance,
  NULLIF(CAST(nciks AS VARCHAR), '') AS nciks,
  NULLIF(CAST(aciks AS VARCHAR), '') AS aciks,
  NULLIF(CAST(source_file AS VARCHAR), '') AS source_file
FROM fs_sub
