-- uses: build_warehouse
SELECT * FROM build_warehouse
